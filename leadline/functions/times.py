"""Date and time expressions. All use timezone-naive timestamps, so the session time zone has no effect."""

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    convert_timezone,
    date_format,
    date_part,
    datediff,
    explode,
    expr,
    lit,
    make_dt_interval,
    sequence,
    trunc,
)

from leadline.schemas import EARLIEST_TIME, LATEST_TIME

# Timestamps are stored at minute precision; 29.999 seconds or more rounds up.
ROUNDING_SHIFT = "INTERVAL '30.001' SECOND"

# For example, "March 2025".
MONTH_LABEL_FORMAT = "MMMM yyyy"


def utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp_ntz_lit(value: date) -> Column:
    """Convert a date or naive datetime to a ``timestamp_ntz`` literal."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a ``timestamp_ntz`` in UTC."""
    return timestamp_ntz_lit(date(1970, 1, 1)) + seconds * expr("INTERVAL '1' SECOND")


def round_to_minute(ts: Column) -> Column:
    """Round to the nearest minute, which may roll over into the next day or year."""
    shifted = ts + expr(ROUNDING_SHIFT)
    return shifted - make_dt_interval(secs=date_part(lit("SECOND"), shifted))


def to_warehouse_time(utc_col: str, zone: str = "UTC") -> Column:
    """Convert a UTC timestamp to the warehouse format: local time in ``zone``, rounded to the minute."""
    ts = col(utc_col)
    return round_to_minute(
        ts if zone == "UTC" else convert_timezone(lit("UTC"), lit(zone), ts)
    )


def is_storable_time(ts: Column) -> Column:
    return ts.between(timestamp_ntz_lit(EARLIEST_TIME), timestamp_ntz_lit(LATEST_TIME))


def to_day(ts: Column | str) -> Column:
    return (col(ts) if isinstance(ts, str) else ts).cast("date")


def to_month_start(ts: Column | str) -> Column:
    """Truncate a timestamp to the first day of its month."""
    return trunc(to_day(ts), "month")


def calendar_days_between(start: Column | str, end: Column | str) -> Column:
    """Count calendar days from ``start`` to ``end``. 23:59 to 00:01 is one day, and the result may be negative."""
    return datediff(to_day(end), to_day(start)).cast("long")


def seconds_between(start: str, end: str) -> Column:
    return (col(end) - col(start)).cast("long")


def shift_month(day: date, months: int) -> date:
    """Return the first day of the month that is ``months`` months after ``day``."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(year, month + 1, 1)


def explode_months(first_month: date, last_month: date) -> Column:
    """Explode into one row per month from ``first_month`` to ``last_month`` inclusive, as ``month_start``."""
    return explode(
        sequence(lit(first_month), lit(last_month), expr("INTERVAL 1 MONTH"))
    ).alias("month_start")


def in_period(ts_col: str, start: date, end: date) -> Column:
    """Return whether the timestamp is in ``[start, end)``, in a form that supports predicate pushdown."""
    return (col(ts_col) >= timestamp_ntz_lit(start)) & (
        col(ts_col) < timestamp_ntz_lit(end)
    )


def in_months(ts_col: str, first_month: date, last_month: date) -> Column:
    return in_period(ts_col, first_month, shift_month(last_month, 1))


def trailing_year_bounds(as_of: date) -> tuple[date, date]:
    """Return the first and last month of the trailing-year reporting window.

    The window ends with the first month that starts on or after ``as_of``. It spans 13 months when
    ``as_of`` is the first of a month; otherwise it spans 14 and ends with the following month.
    """
    return shift_month(as_of, -12), shift_month(as_of, 0 if as_of.day == 1 else 1)


def month_label(month_col: str) -> Column:
    return date_format(month_col, MONTH_LABEL_FORMAT)
