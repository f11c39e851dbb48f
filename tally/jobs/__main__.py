"""Run one job: `python -m tally.jobs <command> --help` lists the arguments."""

from __future__ import annotations

import sys

from tally.jobs.runner import parser
from tally.session import build_session


def main(argv: list[str] | None = None) -> int:
    args = parser().parse_args(argv)
    spark = build_session()
    try:
        args.fn(spark, args)
    except Exception as err:
        print(f"{args.command} failed: {err}", file=sys.stderr)
        return 1
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
