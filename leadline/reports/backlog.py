"""Reports on the backlog of unreleased commits: size, age and time to release."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    lit,
    posexplode,
    product,
    struct,
    when,
)

from leadline.functions.measures import is_released, lead_days
from leadline.functions.times import (
    explode_months,
    calendar_days_between,
    to_month_start,
    shift_month,
    timestamp_ntz_lit,
)

# Inclusive upper bound of each age band, in days; anything above the last is "older".
AGE_BANDS = {"future": -1, "0-7": 7, "8-30": 30, "31-90": 90, "91-365": 365}

SURVIVAL_HORIZONS = (1, 7, 30, 90, 365)


def backlog_exit_time() -> Column:
    """Return the later of the commit and release timestamps, or null for an unreleased commit."""
    return when(is_released(), greatest("commit_timestamp", "release_timestamp"))


def backlog_by_month(commits: DataFrame, as_of: date) -> DataFrame:
    """Count authored, released and still unreleased commits for the month of ``as_of`` and the previous twelve."""
    baseline_month = shift_month(as_of, -13)
    last_month = shift_month(as_of, 0)
    events = commits.select(
        "repo_name",
        posexplode(array("commit_timestamp", backlog_exit_time())).alias("out", "at"),
    )
    monthly_counts = (
        events.where(col("at").isNotNull())
        .groupBy(
            "repo_name",
            greatest(to_month_start("at"), lit(baseline_month)).alias("month_start"),
        )
        .agg(
            count_if(col("out") == 0).alias("entered"),
            count_if(col("out") == 1).alias("shipped"),
        )
    )
    months = (
        commits.select("repo_name")
        .distinct()
        .select("repo_name", explode_months(baseline_month, last_month))
    )
    cumulative_window = Window.partitionBy("repo_name").orderBy("month_start")
    return (
        months.join(monthly_counts, ["repo_name", "month_start"], "left")
        .fillna(0)
        .withColumn(
            "backlog", F.sum(col("entered") - col("shipped")).over(cumulative_window)
        )
        .where(col("month_start") > baseline_month)
    )


def unreleased_commit_aging(commits: DataFrame, as_of: date) -> DataFrame:
    """Count each repository's unreleased commits by age band and report the oldest commit in each band."""
    age_days = calendar_days_between("commit_timestamp", lit(as_of))
    age_band = coalesce(
        *[when(age_days <= max_age, name) for name, max_age in AGE_BANDS.items()],
        lit("older")
    )
    return (
        commits.where(~is_released())
        .groupBy("repo_name", age_band.alias("age_band"))
        .agg(
            count("*").alias("commit_count"),
            F.max(age_days).alias("oldest_age_days"),
            F.min(struct("commit_timestamp", "commit_hash"))["commit_hash"].alias(
                "oldest_commit"
            ),
        )
        .withColumn(
            "share",
            col("commit_count")
            / F.sum("commit_count").over(Window.partitionBy("repo_name")),
        )
    )


def time_to_release_survival(
    commits: DataFrame, as_of: date, horizons: tuple[int, ...] = SURVIVAL_HORIZONS
) -> DataFrame:
    """Compute the Kaplan-Meier estimate of the share of commits released within each horizon.

    Unlike mean lead time, this includes commits still unreleased at ``as_of``, as right-censored observations.
    """
    is_event = (col("release_timestamp") < timestamp_ntz_lit(as_of)).eqNullSafe(True)
    age_days = calendar_days_between("commit_timestamp", lit(as_of))
    duration = when(is_event, greatest(lead_days(), lit(0))).otherwise(age_days)
    at_risk_window = Window.partitionBy("repo_name").orderBy(desc("duration"))
    within_horizon = col("duration") <= col("horizon_days")
    survival_factor = when(
        within_horizon, 1 - col("events") / col("waiting")
    ).otherwise(1.0)
    return (
        commits.where(col("commit_timestamp") < timestamp_ntz_lit(as_of))
        .groupBy("repo_name", duration.alias("duration"))
        .agg(count("*").alias("commits"), count_if(is_event).alias("events"))
        .withColumn("waiting", F.sum("commits").over(at_risk_window))
        .withColumn("horizon_days", explode(lit(list(horizons))))
        .groupBy("repo_name", "horizon_days")
        .agg(
            F.sum(when(within_horizon, col("events")).otherwise(0)).alias("released"),
            F.sum(when(within_horizon, 0).otherwise(col("commits"))).alias("at_risk"),
            (1 - product(survival_factor)).alias("released_share"),
        )
    )
