"""Column expressions for point-of-sale timestamps, which are local and have no time zone.

Dates are never converted through the session time zone, so DST transitions cannot shift a sale.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_format,
    lit,
    make_dt_interval,
    regexp_extract,
    substring_index,
    trunc,
    try_to_timestamp,
    upper,
    weekday,
    when,
)

_MINUTES_SECONDS_PATTERN = r":[0-5][0-9](:[0-5][0-9](\.[0-9]{1,6})?)?"
# HH:mm, HH:mm:ss, or HH:mm:ss with up to six fractional digits.
TIME_24H_PATTERN = rf"\A([01][0-9]|2[0-3]){_MINUTES_SECONDS_PATTERN}\z"
# Regex for each named time format. "12h" is "24h" with an hour of 1 to 12 and an AM/PM suffix.
TIME_FORMATS = {
    "24h": TIME_24H_PATTERN,
    "24h_whole_seconds": r"\A([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z",
    "12h": rf"\A(0?[1-9]|1[0-2])({_MINUTES_SECONDS_PATTERN}) [AaPp][Mm]\z",
}
DEFAULT_TIME_FORMATS = ("24h",)


def combine_timestamp(
    date: Column, time: Column, formats: Sequence[str] = DEFAULT_TIME_FORMATS
) -> Column:
    """Combine a date and a time using the first matching format. Return null if none matches.

    A format is a name from ``TIME_FORMATS`` or a Spark datetime pattern such as "HH.mm".
    """
    time_24h = coalesce(*(_to_24_hour_time(time, fmt) for fmt in formats))
    return concat(date.cast("string"), lit(" "), time_24h).try_cast("timestamp_ntz")


def detect_time_format(time: Column, formats: Sequence[str]) -> Column:
    """Return the first matching format, "missing" for null, or "unreadable" if none matches."""
    matches = (when(_to_24_hour_time(time, fmt).isNotNull(), fmt) for fmt in formats)
    return coalesce(when(time.isNull(), "missing"), *matches, lit("unreadable"))


def month_start(moment: Column) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(moment.cast("date"), "month")


def hour_start(moment: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return moment.cast("date").cast("timestamp_ntz") + make_dt_interval(
        hours=F.hour(moment)
    )


def iso_weekday(moment: Column) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return weekday(moment.cast("date")) + 1


def _to_24_hour_time(time: Column, fmt: str) -> Column:
    if fmt not in TIME_FORMATS:
        return date_format(try_to_timestamp(time, lit(fmt)), "HH:mm:ss.SSSSSS")
    pattern, time_24h = TIME_FORMATS[fmt], time
    if fmt == "12h":
        pm_offset = when(upper(time).endswith("PM"), 12).otherwise(0)
        hour = substring_index(time, ":", 1).try_cast("int") % 12 + pm_offset
        time_24h = concat(hour.cast("string"), regexp_extract(time, pattern, 2))
    return when(time.rlike(pattern), time_24h)
