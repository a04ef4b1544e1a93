"""Time-zone independent calendar and formatting expressions.

Load times are instants. These expressions derive UTC calendar values from
the epoch microseconds, so results do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The loader's log pattern: day first, and the seconds field printed twice
# after the dot instead of a fraction.
LOG_PATTERN = "dd/MM/yyyy HH:mm:ss.ss"

_MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_wall_clock(ts: Column | str) -> Column:
    """The UTC wall-clock reading of an instant as TIMESTAMP_NTZ, microseconds dropped."""
    micros = F.unix_micros(_col(ts))
    secs = F.floor(micros / F.lit(1_000_000))
    day = F.date_from_unix_date(F.floor(secs / F.lit(86_400)).cast("int"))
    sod = F.pmod(secs, F.lit(86_400))
    return F.make_timestamp_ntz(
        F.year(day),
        F.month(day),
        F.dayofmonth(day),
        F.floor(sod / 3600).cast("int"),
        F.floor(F.pmod(sod, F.lit(3600)) / 60).cast("int"),
        F.pmod(sod, F.lit(60)).cast("decimal(8,6)"),
    )


def format_utc(ts: Column | str, pattern: str = LOG_PATTERN) -> Column:
    """Format an instant in UTC with a datetime pattern (default: the loader's log pattern)."""
    return F.date_format(utc_wall_clock(ts), pattern)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in seconds, with microsecond precision."""
    return (F.unix_micros(_col(end)) - F.unix_micros(_col(start))) / F.lit(1_000_000.0)
