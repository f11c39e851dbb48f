"""Plain text outputs: key/value lines, delimited lines and preformatted lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def as_text(col: str | Column) -> Column:
    """A value as text, null written as an empty field."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.cast("string"), F.lit(""))


def key_value_lines(df: DataFrame, key: str, values: Sequence[str], sep: str = "\t", value_sep: str = " ") -> DataFrame:
    """`key<sep>v1<value_sep>v2...` per row, in the frame's order."""
    value = F.concat_ws(value_sep, *[as_text(v) for v in values])
    return df.select(F.concat(as_text(key), F.lit(sep), value).alias("value"))


def delimited_lines(df: DataFrame, sep: str = "\t") -> DataFrame:
    """Every column as text joined by `sep`, written verbatim (no quoting, no trimming)."""
    return df.select(F.concat_ws(sep, *[as_text(c) for c in df.columns]).alias("value"))


def write_lines(lines: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """One text line per row, one part file per partition; fails if `path` exists by default."""
    lines.write.mode(mode).text(path)
