"""Date and duration expressions, all independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_HOUR = 3600
_SECONDS_PER_DAY = 86400


def utc_date(timestamp: Column) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def utc_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_seconds(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_HOUR) * _SECONDS_PER_HOUR
    )


def duration_minutes(text: Column) -> Column:
    """Parse a free-text duration into minutes: '1 hour 15 mins' is 75, '1 to 2 hours' is 120, 'overnight' is null."""
    hours, minutes = (
        F.regexp_extract(F.lower(text), f"(?<![0-9])([0-9]++) *+{unit}", 1)
        for unit in ("hour", "min")
    )

    def parse_component(digits: Column) -> Column:
        return F.when(digits == "", 0).otherwise(digits.try_cast("bigint"))

    total_minutes = F.try_add(
        F.try_multiply(parse_component(hours), F.lit(60)), parse_component(minutes)
    )
    return F.when((hours != "") | (minutes != ""), total_minutes)
