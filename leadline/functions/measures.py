"""Metric expressions shared across reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, count, when

from leadline.functions.times import calendar_days_between


def is_released() -> Column:
    """Return whether a stored commit has a release timestamp. The value is not checked for plausibility."""
    return col("release_timestamp").isNotNull()


def lead_days() -> Column:
    """Return a stored commit's lead time in calendar days, or null if it is unreleased."""
    return calendar_days_between("commit_timestamp", "release_timestamp")


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Perform exact integer division, truncating toward zero. Return null if ``divisor`` is zero."""
    return call_function("div", dividend, when(divisor != 0, divisor))


def truncated_mean(value: Column) -> Column:
    """Aggregate integers to their mean, truncated toward zero. For example, -1 and -2 give -1."""
    return integer_divide(F.sum(value), count(value))
