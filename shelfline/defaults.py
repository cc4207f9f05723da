"""Default values for job parameters. Each can be overridden by a job argument."""

from datetime import date, datetime, time, timedelta

# Stock levels and order statuses were extracted at the start of this day.
SNAPSHOT_DATE = date(2025, 3, 24)
SNAPSHOT_TIME = datetime.combine(SNAPSHOT_DATE, time.min)
HISTORY_START = date(2024, 11, 4)
PERIOD_END = SNAPSHOT_TIME + timedelta(weeks=1)

KEYWORD = "milk"
CHALLENGER_BRAND = "Zelvique"
INCUMBENT_BRAND = "Korvanthe"
