"""Zone-free date parsing for the report export's ``M/d/yyyy H:mm`` format.

Parsing yields ``TIMESTAMP_NTZ`` values directly from the matched fields, so
the result never depends on the session time zone (no daylight-saving gaps),
and impossible values (hour 24, 30 February) become NULL instead of failing.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_US_DATE = r"^(\d{1,2})/(\d{1,2})/(\d{4})"
_US_DATETIME = _US_DATE + r" (\d{1,2}):([0-5]\d)"


def _parse(col: Column, pattern: str, order: str) -> Column:
    """Put the matched fields into ISO order and cast once. An expression per
    field would be copied wherever the result is used, and past some size
    the JVM no longer compiles a stage's code."""
    iso = F.regexp_replace(col, pattern + "(?s:.*)", order)
    return F.when(col.rlike(pattern + "$"), iso.try_cast("timestamp_ntz"))


def parse_us_datetime(col: Column, floor_hour: bool = False) -> Column:
    """``M/d/yyyy H:mm`` (hour 0-23) to TIMESTAMP_NTZ, NULL when invalid.

    With ``floor_hour`` the minutes are dropped, which truncates to the hour.
    """
    return _parse(col, _US_DATETIME, "$3-$1-$2 $4:00:00" if floor_hour else "$3-$1-$2 $4:$5:00")


def parse_us_date(col: Column) -> Column:
    """``M/d/yyyy`` to DATE, NULL when invalid."""
    return F.to_date(_parse(col, _US_DATE, "$3-$1-$2 00:00:00"))


def floor_to_hour(col: Column) -> Column:
    """Truncate a TIMESTAMP_NTZ to the hour, keeping the NTZ type."""
    return F.try_make_timestamp_ntz(F.year(col), F.month(col), F.dayofmonth(col),
                                    F.hour(col), F.lit(0), F.lit(0))


def lag_days(start: Column, end_date: Column) -> Column:
    """Whole days from a timestamp to midnight of a later date, floored.

    floor((end - start) / 1 day) equals the calendar-day difference, less one
    when the start is past midnight, so it is computed in integers. A sighting
    at 20:00 posted the same day gives -1, which callers treat as invalid.
    """
    past_midnight = (F.hour(start) > 0) | (F.minute(start) > 0) | (F.second(start) > 0)
    return F.datediff(end_date, F.to_date(start)) - F.when(past_midnight, 1).otherwise(0)


def hours_since(col: Column, start: str) -> Column:
    """Whole hours from ``start`` (``yyyy-MM-dd HH:mm:ss``) to a TIMESTAMP_NTZ,
    computed from calendar fields, so no session time zone (and no daylight
    saving) is involved."""
    base = F.lit(start).cast("timestamp_ntz")
    days = F.datediff(F.to_date(col), F.to_date(base))
    return days * 24 + (F.hour(col) - F.hour(base))


def seconds_since(col: Column, start: str) -> Column:
    """Seconds from ``start`` (``yyyy-MM-dd HH:mm:ss``) to a TIMESTAMP_NTZ, in no time zone."""
    base = F.lit(start).cast("timestamp_ntz")
    seconds = [F.hour(x) * 3600 + F.minute(x) * 60 + F.second(x) for x in (col, base)]
    return F.datediff(F.to_date(col), F.to_date(base)).cast("long") * 86400 + seconds[0] - seconds[1]


def year_month(col: Column) -> Column:
    """``yyyyMM`` text of a date or TIMESTAMP_NTZ, from its calendar fields."""
    return F.format_string("%04d%02d", F.year(col), F.month(col))
