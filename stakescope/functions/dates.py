"""UTC date, week and epoch helpers that are independent of the session time zone."""

from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    date_sub,
    floor,
    format_string,
    lit,
    pmod,
    substring_index,
    trunc,
    unix_micros,
    unix_seconds,
)

from stakescope.settings import ANCHOR_DATE, ANCHOR_EPOCH, DAYS_PER_EPOCH

SECONDS_PER_DAY = 86_400
SECONDS_PER_EPOCH = int(DAYS_PER_EPOCH * SECONDS_PER_DAY)


def day_start(day: date) -> datetime:
    """Return midnight UTC on the given date."""
    return datetime.combine(day, time.min, timezone.utc)


def epoch_start(epoch: int) -> datetime:
    """Return the start timestamp of an epoch."""
    return day_start(ANCHOR_DATE) + timedelta(
        days=(epoch - ANCHOR_EPOCH) * DAYS_PER_EPOCH
    )


def next_month(day: date) -> date:
    """Return the first day of the following month."""
    return (day.replace(day=1) + timedelta(days=31)).replace(day=1)


def unix_day(seconds: Column) -> Column:
    """Convert Unix seconds to a UTC date; null when outside the supported date range."""
    return date_from_unix_date(floor(seconds / SECONDS_PER_DAY).try_cast("int"))


def utc_date(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return unix_day(unix_seconds(instant))


def utc_month(instant: Column | str) -> Column:
    """Return the UTC month of a timestamp as a ``yyyy-MM`` string."""
    return substring_index(utc_date(instant).cast("string"), "-", 2)


def utc_text(instant: Column | str) -> Column:
    """Format a timestamp in UTC as ``yyyy-MM-ddTHH:mm:ss.ffffff``."""
    second_of_day = pmod(unix_seconds(instant), SECONDS_PER_DAY)
    return format_string(
        "%sT%02d:%02d:%02d.%06d",
        utc_date(instant).cast("string"),
        floor(second_of_day / 3600),
        floor(second_of_day / 60) % 60,
        second_of_day % 60,
        pmod(unix_micros(instant), 1_000_000),
    )


def week_start(day: Column | str) -> Column:
    """Return the Monday of a date's week."""
    return trunc(day, "week")


def _seconds_since_genesis(instant: Column | str) -> Column:
    return unix_seconds(instant) - int(epoch_start(0).timestamp())


def epoch_of(instant: Column | str) -> Column:
    """Return the epoch that contains a timestamp."""
    return floor(_seconds_since_genesis(instant) / SECONDS_PER_EPOCH)


def seconds_into_epoch(instant: Column | str) -> Column:
    """Return the seconds elapsed since the start of a timestamp's epoch."""
    return pmod(_seconds_since_genesis(instant), SECONDS_PER_EPOCH)


def epoch_date(epoch: Column) -> Column:
    """Return the first full UTC day of an epoch."""
    days_before_anchor = floor((ANCHOR_EPOCH - epoch) * DAYS_PER_EPOCH)
    return date_sub(lit(ANCHOR_DATE), days_before_anchor.cast("int"))
