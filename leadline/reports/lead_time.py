"""Lead time reports: percentiles, rollups, trends and outliers.

Lead times are whole days, so commits are pre-aggregated into histograms before any sort. Window
functions run over these aggregates, whose size is bounded by the date range, never over individual commits.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    count_if,
    get,
    greatest,
    grouping_id,
    lit,
    percentile_approx,
    trunc,
    try_divide,
    unix_date,
    when,
    year,
)

from leadline.functions.measures import truncated_mean
from leadline.functions.times import (
    to_day,
    explode_months,
    in_months,
    to_month_start,
    shift_month,
)
from leadline.operators.joins import join_lookup
from leadline.reports.delivery import commit_lead_time

PERCENTILES = (50, 90, 99)

# Fitted values this close to zero are treated as floating-point error.
ZERO_TOLERANCE = 1e-6


def lead_time_percentiles(commits: DataFrame) -> DataFrame:
    """Compute exact lead time percentiles per repository and quarter using the nearest-rank method."""
    group_cols = ["repo_name", "quarter_start"]
    quarter = trunc(to_day("release_timestamp"), "quarter").alias("quarter_start")
    histogram = (
        commit_lead_time(commits).groupBy("repo_name", quarter, "lead_days").count()
    )
    percentile_cols = {
        f"p{percent}_days": _percentile(group_cols, "lead_days", percent)
        for percent in PERCENTILES
    }
    return (
        histogram.withColumns(percentile_cols)
        .groupBy(*group_cols)
        .agg(
            F.sum("count").alias("commit_count"),
            F.min("lead_days").alias("min_days"),
            *[F.min(name).alias(name) for name in percentile_cols],
            F.max("lead_days").alias("max_days"),
        )
    )


def fleet_lead_time_quantiles(
    commits: DataFrame, rank_error: float = 0.0001
) -> DataFrame:
    """Compute approximate lead time percentiles per month across all repositories using mergeable sketches."""
    quantiles = [percent / 100 for percent in PERCENTILES]
    estimates = percentile_approx("lead_days", quantiles, round(1 / rank_error))
    return (
        commit_lead_time(commits)
        .groupBy(to_month_start("release_timestamp").alias("month_start"))
        .agg(
            F.count("*").alias("commit_count"),
            *[
                estimates[index].alias(f"p{percent}_days")
                for index, percent in enumerate(PERCENTILES)
            ],
        )
    )


def lead_time_rollup(commits: DataFrame) -> DataFrame:
    """Aggregate lead time by repository and year, with subtotals for each dimension and a grand total."""
    levels = array(*map(lit, ["repo_year", "repo", "year", "all"]))
    return (
        commit_lead_time(commits)
        .withColumn("release_year", year("release_timestamp"))
        .cube("repo_name", "release_year")
        .agg(
            get(levels, grouping_id().cast("int")).alias("level"),
            F.count("*").alias("commit_count"),
            count_distinct("commit_hash").alias("distinct_commits"),
            count_if(col("lead_days").between(0, 7)).alias("within_week"),
            truncated_mean(col("lead_days")).alias("average_lead_time"),
        )
        .select(
            "level",
            "repo_name",
            "release_year",
            "commit_count",
            "distinct_commits",
            "within_week",
            "average_lead_time",
        )
    )


def lead_time_rolling(
    commits: DataFrame, as_of: date, window_months: int = 3
) -> DataFrame:
    """Compute rolling mean lead time for the month of ``as_of`` and the previous twelve, with prior-year values."""
    first_month = shift_month(as_of, -12)
    last_month = shift_month(as_of, 0)
    lookback_start = shift_month(first_month, -11 - window_months)
    monthly_totals = (
        commit_lead_time(commits)
        .where(in_months("release_timestamp", lookback_start, last_month))
        .groupBy("repo_name", to_month_start("release_timestamp").alias("month_start"))
        .agg(F.count("*").alias("commits"), F.sum("lead_days").alias("days"))
    )
    month_spine = (
        commits.select("repo_name")
        .distinct()
        .select("repo_name", explode_months(lookback_start, last_month))
    )

    def build_rolling_cols(prefix: str, lag_months: int) -> list[Column]:
        window = Window.partitionBy("repo_name").orderBy("month_start")
        window = window.rowsBetween(1 - window_months - lag_months, -lag_months)
        count = coalesce(F.sum("commits").over(window), lit(0))
        mean = try_divide(F.sum("days").over(window), count)
        return [
            count.alias(f"{prefix}commit_count"),
            mean.alias(f"{prefix}mean_lead_days"),
        ]

    return (
        month_spine.join(monthly_totals, ["repo_name", "month_start"], "left")
        .select(
            "repo_name",
            "month_start",
            *build_rolling_cols("", 0),
            *build_rolling_cols("prior_", 12),
        )
        .where(col("month_start") >= first_month)
    )


def lead_time_trend(commits: DataFrame, min_release_days: int = 3) -> DataFrame:
    """Fit a least-squares regression of lead time on release date for each repository.

    A positive slope means delivery is slowing down. The sums are exact decimals, so the fit avoids
    floating-point cancellation and does not depend on row order.
    """
    daily_totals = (
        commit_lead_time(commits)
        .groupBy("repo_name", unix_date(to_day("release_timestamp")).alias("day"))
        .agg(F.count("*").alias("commits"), F.sum("lead_days").alias("days"))
    )
    day = col("day").cast("decimal(8, 0)")
    sums = daily_totals.groupBy("repo_name").agg(
        F.sum("commits").alias("commit_count"),
        F.count("*").alias("release_days"),
        F.max(day).alias("last_day"),
        F.sum(day * col("commits")).alias("x"),
        F.sum(day * day * col("commits")).alias("xx"),
        F.sum("days").alias("y"),
        F.sum(day * col("days")).alias("xy"),
    )
    n, sum_x, sum_xx, sum_y, sum_xy = map(col, ["commit_count", "x", "xx", "y", "xy"])
    slope = (n * sum_xy - sum_x * sum_y).cast("double") / (
        n * sum_xx - sum_x * sum_x
    ).cast("double")
    fitted = (sum_y + slope * (n * col("last_day") - sum_x).cast("double")) / n
    return sums.where(col("release_days") >= min_release_days).select(
        "repo_name",
        "commit_count",
        "release_days",
        _snap_to_zero(slope * 365).alias("days_per_year"),
        _snap_to_zero(fitted).alias("fitted_lead_days"),
    )


def lead_time_anomalies(
    commits: DataFrame, min_commits: int = 20, mad_threshold: int = 5
) -> DataFrame:
    """Find commits more than ``mad_threshold`` median absolute deviations from their repository's median lead time."""
    released_commits = commit_lead_time(commits).select(
        "repo_name", "commit_hash", "lead_days"
    )
    outliers = (
        released_commits.groupBy("repo_name", "lead_days")
        .count()
        .withColumn("median_days", _percentile(["repo_name"], "lead_days", 50))
        .withColumn("deviation", F.abs(col("lead_days") - col("median_days")))
        .withColumn("spread_days", _percentile(["repo_name"], "deviation", 50))
        .withColumn("commits", F.sum("count").over(Window.partitionBy("repo_name")))
        .where(col("commits") >= min_commits)
        .where(col("deviation") > mad_threshold * greatest("spread_days", lit(1)))
    )
    direction = when(col("lead_days") > col("median_days"), "high").otherwise("low")
    return join_lookup(released_commits, outliers, ["repo_name", "lead_days"]).select(
        *released_commits.columns,
        "median_days",
        "spread_days",
        direction.alias("direction"),
    )


def _percentile(group_cols: list[str], value_col: str, percent: int) -> Column:
    """Return each group's value at rank ceil(percent * n / 100), given a histogram with a ``count`` column."""
    window = Window.partitionBy(*group_cols)
    reaches_rank = 100 * F.sum("count").over(
        window.orderBy(value_col)
    ) >= percent * F.sum("count").over(window)
    return F.min(when(reaches_rank, col(value_col))).over(window)


def _snap_to_zero(value: Column) -> Column:
    return when(F.abs(value) <= ZERO_TOLERANCE, 0.0).otherwise(value)
