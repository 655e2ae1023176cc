"""Epoch-based time arithmetic, so results are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import month, unix_micros, year

from tillhouse.functions.numbers import floor_div

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400


def epoch_seconds(moment: Column | str) -> Column:
    """Return the fractional seconds since the Unix epoch."""
    return unix_micros(moment) / MICROS_PER_SECOND


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the fractional seconds elapsed from `start` to `end`."""
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_SECOND


def time_bucket_index(moment: Column | str, bucket_seconds: int) -> Column:
    """Return the index of the epoch-aligned time bucket that contains the timestamp."""
    return floor_div(unix_micros(moment), bucket_seconds * MICROS_PER_SECOND)


def date_parts(date_col: Column | str) -> list[Column]:
    """Return the `year` and `month` columns of a date."""
    return [year(date_col).alias("year"), month(date_col).alias("month")]
