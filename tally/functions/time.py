"""Time bucketing that does not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def utc_hour(ts: Column | str) -> Column:
    """Start of the UTC hour holding `ts`, computed on the absolute instant."""
    c = F.col(ts) if isinstance(ts, str) else ts
    micros = F.unix_micros(c)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))


def utc_date(ts: str) -> Column:
    """The UTC date that holds `ts`."""
    micros = F.unix_micros(ts)
    return F.date_from_unix_date(((micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / MICROS_PER_DAY).cast("int"))
