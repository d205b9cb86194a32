"""UTC date and time functions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Epoch seconds of 0001-01-01 00:00:00 and 9999-12-31 23:59:59, the range of four-digit years.
MIN_EPOCH_SECONDS = -62_135_596_800
MAX_EPOCH_SECONDS = 253_402_300_799

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400


def floor_to_multiple(value: Column, step: int) -> Column:
    """Round the value down to a multiple of `step`."""
    return value - F.pmod(value, F.lit(step))


def nullify_invalid_epoch_seconds(seconds: Column) -> Column:
    """Return the epoch seconds, or null if they are outside the supported date range."""
    return F.when(seconds.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS), seconds)


def seconds_from_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to whole seconds, rounding down even before 1970."""
    return F.call_function("div", millis, F.lit(1000)) - (millis % 1000 < 0).cast("int")


def utc_text(seconds: Column) -> Column:
    """Format epoch seconds as 'yyyy-MM-dd HH:mm:ss' in UTC."""
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return F.timestamp_add(
        "SECOND", nullify_invalid_epoch_seconds(seconds), epoch
    ).cast("string")


def utc_day(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date."""
    return F.date_from_unix_date(
        F.floor(nullify_invalid_epoch_seconds(seconds) / SECONDS_PER_DAY).cast("int")
    )


def extract_date(timestamp_col: str) -> Column:
    """Extract the date from a 'yyyy-MM-dd HH:mm:ss' column."""
    return F.substring(timestamp_col, 1, 10).try_cast("date")


def seconds_between(start_col: str, end_col: str) -> Column:
    """Return the signed seconds from `start_col` to `end_col`, both 'yyyy-MM-dd HH:mm:ss'."""
    start, end = (
        F.col(name).try_cast("timestamp_ntz") for name in (start_col, end_col)
    )
    return (end - start).cast("bigint")
