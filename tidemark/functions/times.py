"""Date and time expressions for the two dialects.

All arithmetic is done on ``TIMESTAMP_NTZ`` wall-clock values, so results never
depend on the session time zone.  ``utc_instant`` and ``utc_wall_clock`` convert
between a UTC wall clock and an instant exactly, without going through the
session zone (a cast would, and is an hour out around daylight-saving changes).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stream dialect: digits-digits-digits space digits:digits:digits at the start;
# whatever follows the seconds is ignored, as a lenient date parser does.
ZONED_PATTERN = r"^([0-9]+)-([0-9]+)-([0-9]+) ([0-9]+):([0-9]+):([0-9]+)"

# Batch dialect: 4-digit year, then 1-2 digit month, day, hour, minute, second,
# and nothing else (a trailing carriage return, zone letter or fraction fails).
LOCAL_PATTERN = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})\z"

_MICROS_PER_DAY = 86_400_000_000
# Timestamps end in this year.
_LAST_YEAR = 294_246


def _numbers(text: Column, pattern: str) -> Column:
    """The six digit groups of ``pattern``'s match, as an array (empty when no match)."""
    return F.split(F.regexp_extract(text, pattern, 0), "[^0-9]+", -1)


def _whole_number(digits: Column) -> Column:
    """The number of a run of digits; NULL from 10**13 on, which no timestamp reaches even in seconds."""
    significant = F.regexp_replace(digits, r"^0+(?=[0-9])", "")
    return F.when(F.length(significant) <= 13, significant.cast("bigint"))


def zoned_wall_clock(text: Column) -> Column:
    """Lenient parse of ``Y-M-D h:m:s`` with every out-of-range part rolled over.

    Starts at 1 January of the year and adds months-1, days-1, hours, minutes and
    seconds, so 2024-02-30 is 1 March and second 60 is the next minute, however many
    digits a part has.  A result beyond the timestamp range gives NULL, as does text of another shape.
    """

    def build(p: Column) -> Column:
        year, month, day, hour, minute, second = (_whole_number(F.get(p, i)) for i in range(6))
        return F.struct((year * 12 + month - 1).alias("months"), ((day - 1) * 86_400 + hour * 3_600 + minute * 60 + second).alias("seconds"))

    def add(t: Column) -> Column:
        month = F.pmod(t["months"], F.lit(12))
        year = ((t["months"] - month) / 12).cast("bigint")
        start = F.try_make_timestamp_ntz(F.least(year, F.lit(_LAST_YEAR)).cast("int"), (month + 1).cast("int"), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
        days = F.floor(t["seconds"] / 86_400)
        shift = F.make_dt_interval(F.least(days, F.lit(_LAST_YEAR * 365)).cast("int"), F.lit(0), F.lit(0), (t["seconds"] - days * 86_400).cast("decimal(18,6)"))
        return F.when((year <= _LAST_YEAR) & (year * 366 + days <= _LAST_YEAR * 365), start + shift)

    parts = F.filter(F.array(_numbers(text, ZONED_PATTERN)), lambda p: F.size(p) == 6)
    return F.get(F.transform(F.transform(parts, build), add), 0)


def is_utc(zone: str) -> bool:
    return zone.upper() in ("UTC", "GMT", "Z", "ETC/UTC", "ETC/GMT", "+00:00")


def zone_offset_text(wall_clock: Column, zone: str) -> Column:
    """The zone's UTC offset at a local wall-clock time, as ``+HHmm`` / ``-HHmm``."""
    if is_utc(zone):
        return F.when(wall_clock.isNotNull(), F.lit("+0000"))
    diff = wall_clock - F.convert_timezone(F.lit(zone), F.lit("UTC"), wall_clock)
    minutes = (
        F.extract(F.lit("DAY"), diff) * 1440
        + F.extract(F.lit("HOUR"), diff) * 60
        + F.extract(F.lit("MINUTE"), diff)
    )
    sign = F.when(minutes < 0, F.lit("-")).otherwise(F.lit("+"))
    mag = F.abs(minutes)
    return F.concat(
        sign,
        F.lpad((mag / 60).cast("int").cast("string"), 2, "0"),
        F.lpad((mag % 60).cast("int").cast("string"), 2, "0"),
    )


def iso_text(wall_clock: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss`` of a whole-second wall clock (no session zone involved)."""
    return F.replace(wall_clock.cast("string"), F.lit(" "), F.lit("T"))


def zoned_datetime_text(date_text: Column, time_text: Column, zone: str = "UTC") -> Column:
    wall = zoned_wall_clock(F.concat(date_text, F.lit(" "), time_text))
    return F.concat(iso_text(wall), zone_offset_text(wall, zone))


def local_wall_clock(date_text: Column, time_text: Column) -> Column:
    """Strict parse of ``date time``: a real calendar date and time, else NULL."""
    text = F.concat(date_text, F.lit(" "), time_text)

    def build(p: Column) -> Column:
        y, mo, d, h, mi, s = (F.get(p, i).cast("int") for i in range(6))
        in_range = (y >= 1) & (h <= 23) & (mi <= 59) & (s <= 59)
        return F.when((F.size(p) == 6) & in_range, F.try_make_timestamp_ntz(y, mo, d, h, mi, s))

    return F.get(F.transform(F.array(_numbers(text, LOCAL_PATTERN)), build), 0)


def utc_instant(wall_clock: Column) -> Column:
    """The instant (``TIMESTAMP``) whose UTC wall clock is ``wall_clock``."""
    return F.make_timestamp(
        F.year(wall_clock),
        F.month(wall_clock),
        F.dayofmonth(wall_clock),
        F.hour(wall_clock),
        F.minute(wall_clock),
        F.date_part(F.lit("SECONDS"), wall_clock),
        F.lit("UTC"),
    )


def utc_hour(wall_clock: Column) -> Column:
    """The instant starting the UTC hour of a wall clock (no session zone involved)."""
    return F.make_timestamp(
        F.year(wall_clock), F.month(wall_clock), F.dayofmonth(wall_clock), F.hour(wall_clock), F.lit(0),
        F.lit(0), F.lit("UTC"),
    )


def utc_wall_clock(ts: Column) -> Column:
    """The UTC wall clock (``TIMESTAMP_NTZ``) of an instant."""
    micros = F.unix_micros(ts)
    days = F.floor(micros / F.lit(_MICROS_PER_DAY))
    rem = micros - days * F.lit(_MICROS_PER_DAY)
    date = F.date_add(F.lit("1970-01-01").cast("date"), days.cast("int"))
    return F.make_timestamp_ntz(
        F.year(date),
        F.month(date),
        F.dayofmonth(date),
        (rem / F.lit(3_600_000_000)).cast("int"),
        ((rem / F.lit(60_000_000)) % 60).cast("int"),
        ((rem % F.lit(60_000_000)) / F.lit(1_000_000)).cast("decimal(8,6)"),
    )
