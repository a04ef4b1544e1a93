"""Column expressions: generators, keyed hash, time formatting and text parsing."""

from rangeloom.functions.generators import (
    clustered,
    filler,
    keyed_hash,
    keyed_hash63,
    padded_id,
    random_string,
    randomised,
    scattered,
)
from rangeloom.functions.schema import DATA_COLUMNS, LOADER_COLUMNS, LOADER_SCHEMA, MAX_ID
from rangeloom.functions.timefmt import LOG_PATTERN, format_utc, seconds_between, utc_day

__all__ = [
    "DATA_COLUMNS",
    "LOADER_COLUMNS",
    "LOADER_SCHEMA",
    "LOG_PATTERN",
    "MAX_ID",
    "clustered",
    "filler",
    "format_utc",
    "keyed_hash",
    "keyed_hash63",
    "padded_id",
    "random_string",
    "randomised",
    "scattered",
    "seconds_between",
    "utc_day",
]
