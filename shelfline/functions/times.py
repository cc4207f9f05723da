"""Wall-clock timestamp arithmetic that is independent of the session time zone.

`date_trunc` and similar functions convert to the session time zone first, which shifts timestamps
that fall in a daylight-saving gap.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfline.sources.schema import TIMESTAMP_NTZ

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400


def timestamp_ntz_literal(value: date) -> Column:
    """Return a TIMESTAMP_NTZ literal. A plain date is treated as the start of that day."""
    return F.lit(value.isoformat()).cast(TIMESTAMP_NTZ)


def day_of(ts_col: str) -> Column:
    return F.col(ts_col).cast("date")


def truncate_to_second(ts_col: str) -> Column:
    fraction = F.extract(F.lit("SECOND"), ts_col) % 1
    return F.col(ts_col) - F.make_dt_interval(secs=fraction)


def hour_start(ts_col: str) -> Column:
    return day_of(ts_col).cast(TIMESTAMP_NTZ) + F.make_dt_interval(hours=F.hour(ts_col))


def week_start(ts_col: str) -> Column:
    """Return the Monday of the week containing the timestamp."""
    return F.trunc(day_of(ts_col), "week")


def month_start(ts_col: str) -> Column:
    return F.trunc(day_of(ts_col), "month")


def seconds_between(start_col: str, end_col: str) -> Column:
    return (F.col(end_col) - F.col(start_col)).cast("decimal(20,6)").cast("double")


def days_between(start_col: str, end_col: str) -> Column:
    return seconds_between(start_col, end_col) / SECONDS_PER_DAY


def minute_of_day(time_col: str) -> Column:
    """Parse strict `HH:MM` (00:00 to 23:59) into minutes since midnight, or null if invalid."""
    text = F.col(time_col)
    minutes = text.substr(1, 2).cast("int") * 60 + text.substr(4, 2).cast("int")
    return F.when(text.rlike(r"\A([01][0-9]|2[0-3]):[0-5][0-9]\z"), minutes)
