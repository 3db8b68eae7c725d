"""Time stamps of the access and game logs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Access log stamp: yyyyMMddHHmmss followed by nine fraction digits (UTC).
ACCESS_STAMP_SHAPE = r"^[0-9]{23}\z"
# Game log time: Y年M月D日,<weekday>,h:m:s with one- or two-digit fields.
GAME_TIME_SHAPE = r"^[0-9]{4}年[0-9]{1,2}月[0-9]{1,2}日,[^,]*,[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}\z"


def access_stamp_to_ts(stamp: Column) -> Column:
    """The UTC instant of a 23-digit stamp, truncated to microseconds.

    NULL when the stamp is not 23 digits or its first 14 digits are not a
    real calendar time (30 February, hour 24, second 60, ...). The seconds
    part is parsed with an explicit +0000 offset, so the session time zone
    does not matter; digits 15-20 add the microseconds.
    """
    whole = F.try_to_timestamp(F.concat(F.substring(stamp, 1, 14), F.lit("+0000")),
                               F.lit("yyyyMMddHHmmssxx"))
    micros = F.substring(stamp, 15, 6).cast("bigint")
    return F.when(stamp.rlike(ACCESS_STAMP_SHAPE),
                  F.timestamp_micros(F.unix_micros(whole) + micros))


def game_time_to_ts(text: Column) -> Column:
    """Zone-free time of 'Y年M月D日,W,h:m:s'; the weekday W is ignored.

    NULL unless the text has that exact shape and names a real date and a
    time from 00:00:00 to 23:59:59. The weekday is cut out, and the time is
    built from the six numbers that remain. Year 0 and second 60 are refused
    here, because Spark would take them for the year 1 BC and the next minute.
    """
    numbers = F.split(F.regexp_replace(text, ",[^,]*,", " "), "[^0-9]+")
    year, month, day, hour, minute, second = (F.get(numbers, i).try_cast("int") for i in range(6))
    return F.when(text.rlike(GAME_TIME_SHAPE) & (year > 0) & (second < 60),
                  F.try_make_timestamp_ntz(year, month, day, hour, minute, second))


def _floor_micros(ts: Column, unit: int) -> Column:
    micros = F.unix_micros(ts)
    return micros - F.pmod(micros, F.lit(unit))


def utc_hour(ts: Column) -> Column:
    """The start of the UTC hour that holds an instant, whatever the session time zone."""
    return F.timestamp_micros(_floor_micros(ts, 3_600_000_000))


def utc_day(ts: Column) -> Column:
    """The UTC date of an instant, whatever the session time zone."""
    return F.date_from_unix_date((_floor_micros(ts, 86_400_000_000) / 86_400_000_000).cast("int"))
