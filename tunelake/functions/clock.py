"""UTC calendar values of an epoch-millisecond column.

Everything is derived from day numbers or zone-less timestamps, so neither the session's time zone
nor daylight saving can move a value. A number that no calendar can hold, such as a time sent in
nanoseconds, keeps its row and has null wherever a date or timestamp would be needed.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND_MS = 1000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS
WEEK_MS = 7 * DAY_MS

# About 285,000 years, a little less than a timestamp can be away from 1970.
_CALENDAR_LIMIT_MS = 9 * 10**15


def _to_column(ts: Column | str) -> Column:
    return F.col(ts) if isinstance(ts, str) else ts


def is_in_calendar_range(ts: Column | str) -> Column:
    """Holds for times that are neither null nor beyond the calendar."""
    return _to_column(ts).between(-_CALENDAR_LIMIT_MS, _CALENDAR_LIMIT_MS)


def ms_to_timestamp(ts: Column | str) -> Column:
    """The time as a timestamp, milliseconds kept."""
    return F.when(is_in_calendar_range(ts), F.timestamp_millis(ts))


def period_number(ts: Column | str, period_ms: int) -> Column:
    """The number of whole periods since the epoch; negative before it."""
    whole = F.call_function("div", _to_column(ts), F.lit(period_ms))
    return whole - (_to_column(ts) % period_ms < 0).cast("long")


def partition_period(ts: Column | str, period_ms: int) -> Column:
    """A `period_number` to name folders by: all times beyond the calendar share its outermost."""
    reach = F.lit(_CALENDAR_LIMIT_MS)
    return period_number(F.greatest(F.least(_to_column(ts), reach), -reach), period_ms)


def epoch_seconds(ts: Column | str) -> Column:
    """Seconds since the epoch, fraction kept."""
    return _to_column(ts) / SECOND_MS


def utc_date(ts: Column | str) -> Column:
    """The day of the instant."""
    return F.when(
        is_in_calendar_range(ts),
        F.date_from_unix_date(period_number(ts, DAY_MS).cast("int")),
    )


def utc_hour(ts: Column | str) -> Column:
    """The hour of the day, from 0 to 23."""
    return F.pmod(period_number(ts, HOUR_MS), F.lit(24)).cast("int")


def day_of_week(ts: Column | str) -> Column:
    """The day of the week, from Sunday, 1, to Saturday, 7. The epoch was a Thursday."""
    return F.pmod(period_number(ts, DAY_MS) + 4, F.lit(7)).cast("int") + 1


def format_utc(ts: Column | str) -> Column:
    """The instant as `yyyy-MM-dd HH:mm:ss`, with its milliseconds cut off."""
    epoch = F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")
    zoneless = F.timestamp_add("SECOND", period_number(ts, SECOND_MS), epoch)
    return F.when(is_in_calendar_range(ts), zoneless.cast("string"))


def week_start(ts: Column | str) -> Column:
    """The Monday of the instant's week."""
    return F.trunc(utc_date(ts), "week")


def month_start(ts: Column | str) -> Column:
    """The first day of the instant's month."""
    return F.trunc(utc_date(ts), "month")


def year_month(ts: Column | str) -> list[Column]:
    """The columns `year` and `month`, by which event tables are partitioned."""
    day = utc_date(ts)
    return [F.year(day).alias("year"), F.month(day).alias("month")]


def calendar_units(ts: Column | str) -> list[Column]:
    """The columns of the time dimension.

    `week` is the ISO week while `year` is the calendar year, so 2019-12-31 lies in week 1 of 2019.
    """
    day = utc_date(ts)
    return [
        utc_hour(ts).alias("hour"),
        F.dayofmonth(day).alias("day"),
        F.weekofyear(day).alias("week"),
        F.month(day).alias("month"),
        F.year(day).alias("year"),
        day_of_week(ts).alias("day_of_week"),
    ]
