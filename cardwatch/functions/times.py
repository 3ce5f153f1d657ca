"""Time parsing, differences and formatting, all independent of the session time zone.

Differences are taken on epoch microseconds (elapsed time, not wall-clock time), calendar dates are
derived from the epoch day, and parsing names UTC explicitly, so results do not depend on
``spark.sql.session.timeZone``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_MINUTE = 60_000_000
_MICROS_PER_SECOND = 1_000_000
_MICROS_PER_DAY = 86_400_000_000

# The years 1 to 9999 in seconds since 1970.
_FIRST_SECOND, _LAST_SECOND = -62_135_596_800, 253_402_300_799


def minutes_between(a: Column, b: Column) -> Column:
    """Absolute elapsed whole minutes between two timestamps, truncated."""
    return (F.abs(F.unix_micros(a) - F.unix_micros(b)) / F.lit(_MICROS_PER_MINUTE)).cast("long")


def seconds_between(later: Column, earlier: Column) -> Column:
    """Signed elapsed whole seconds ``later - earlier``, rounded down (towards minus infinity)."""
    return F.floor((F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(_MICROS_PER_SECOND)).cast("long")


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def format_minute(ts: Column) -> Column:
    """``yyyy/MM/dd HH:mm`` in UTC, the layout of printed transactions."""
    micros = F.unix_micros(ts)
    minute_of_day = F.pmod(micros, F.lit(_MICROS_PER_DAY)) / F.lit(_MICROS_PER_MINUTE)
    minute_of_day = minute_of_day.cast("long")
    return F.concat(
        F.date_format(utc_date(ts), "yyyy/MM/dd"),
        F.lit(" "),
        F.lpad((minute_of_day / 60).cast("long").cast("string"), 2, "0"),
        F.lit(":"),
        F.lpad(F.pmod(minute_of_day, F.lit(60)).cast("string"), 2, "0"),
    )


_STRICT_TIME = r"^([0-9]{1,2}):([0-9]{1,2})\z"
_STRICT_DATE = r"^([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})\z"
_LENIENT_TIME = r"^([0-9]+):([0-9]+)\z"
_LENIENT_DATE = r"^([0-9]+)/([0-9]+)/([0-9]+)\z"


def _part(text: Column, pattern: str, idx: int) -> Column:
    return F.regexp_extract(text, pattern, idx).try_cast("int")


def strict_timestamp(time_text: Column, date_text: Column) -> Column:
    """UTC instant from ``H:m`` and ``yyyy/M/d`` fields; NULL unless they form a real date and time.

    Hour and minute, month and day take one or two digits; the year four. Impossible values such as
    ``24:61`` or ``2024/02/30`` give NULL rather than rolling forward.
    """
    ok = F.regexp_like(time_text, F.lit(_STRICT_TIME)) & F.regexp_like(date_text, F.lit(_STRICT_DATE))
    ts = F.try_make_timestamp(
        _part(date_text, _STRICT_DATE, 1),
        _part(date_text, _STRICT_DATE, 2),
        _part(date_text, _STRICT_DATE, 3),
        _part(time_text, _STRICT_TIME, 1),
        _part(time_text, _STRICT_TIME, 2),
        F.lit(0),
        F.lit("UTC"),
    )
    return F.when(ok, ts)


def lenient_timestamp(time_text: Column, date_text: Column) -> Column:
    """UTC instant from ``H:m`` and ``y/M/d`` fields with lenient roll-over.

    The value is midnight of 1 January of the year, plus (month - 1) months, plus (day - 1) days,
    plus the hours and minutes, so ``2024/02/30`` is 1 March and ``24:61`` is 01:01 the next day.
    Each part must be digits; anything else gives NULL, and so does a time outside the years 1 to 9999.
    """
    ok = F.regexp_like(time_text, F.lit(_LENIENT_TIME)) & F.regexp_like(date_text, F.lit(_LENIENT_DATE))

    def part(text: Column, pattern: str, idx: int) -> Column:
        return _part(text, pattern, idx).cast("long")

    months = part(date_text, _LENIENT_DATE, 1) * 12 + part(date_text, _LENIENT_DATE, 2) - 1
    year = F.floor(months / 12)
    first = F.try_make_timestamp(
        F.when(year.between(0, 9999), year).cast("int"), (F.pmod(months, F.lit(12)) + 1).cast("int"), F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC")
    )
    minutes = (
        (part(date_text, _LENIENT_DATE, 3) - 1) * 1440 + part(time_text, _LENIENT_TIME, 1) * 60 + part(time_text, _LENIENT_TIME, 2)
    )
    seconds = F.unix_seconds(first) + minutes * 60
    return F.when(ok & seconds.between(_FIRST_SECOND, _LAST_SECOND), F.timestamp_seconds(seconds))
