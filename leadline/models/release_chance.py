"""Predict the probability that a new commit is released within 30 days.

Features describe the repository as of the start of the commit's day, which prevents data leakage. They
are the same for all commits of a repository and day, so the model trains on one row per repository and day.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    lit,
    log1p,
    try_divide,
    unix_date,
    when,
)

from leadline.cluster import materialize
from leadline.functions.measures import lead_days
from leadline.functions.times import to_day, in_period
from leadline.models import regression
from leadline.operators.joins import join_lookup
from leadline.reports.backlog import backlog_exit_time
from leadline.schemas import COMMIT_KEY

HORIZON_DAYS = 30
DAY_KEY = ["repo_name", "day"]

# Lookback windows, in days, for the rolling sums of repository activity.
LOOKBACK_DAYS = {"month": 30, "quarter": 90, "year": 365}


def is_released_within_horizon() -> Column:
    return (lead_days() <= HORIZON_DAYS).eqNullSafe(True)


def build_daily_repo_stats(commits: DataFrame, releases: DataFrame) -> DataFrame:
    """Return ``written`` and ``in_time`` counts and historical aggregates for each repository and day with commits."""
    commit_counts = commits.groupBy(
        "repo_name", to_day("commit_timestamp").alias("day")
    ).agg(
        count("*").alias("written"),
        count_if(is_released_within_horizon()).alias("in_time"),
    )
    # A commit's outcome is only known once its horizon has passed.
    outcomes = commit_counts.withColumn("day", date_add("day", HORIZON_DAYS)).toDF(
        *DAY_KEY, "decided", "hits"
    )
    backlog_exits = commits.groupBy(
        "repo_name", to_day(backlog_exit_time()).alias("day")
    ).agg(count("*").alias("shipped"))
    release_days = releases.select(
        "repo_name", to_day("release_timestamp").alias("day"), lit(1).alias("tagged")
    ).distinct()
    events = commit_counts
    for event_df in (outcomes, backlog_exits.dropna(), release_days):
        events = events.unionByName(event_df, allowMissingColumns=True)
    metric_columns = events.columns[len(DAY_KEY) :]
    daily_counts = (
        events.groupBy(*DAY_KEY)
        .agg(*[F.sum(name).alias(name) for name in metric_columns])
        .fillna(0)
    )

    repo_window = Window.partitionBy("repo_name").orderBy(unix_date("day"))
    history_window = repo_window.rangeBetween(Window.unboundedPreceding, -1)
    windows = {
        period: repo_window.rangeBetween(-days, -1)
        for period, days in LOOKBACK_DAYS.items()
    } | {"ever": history_window}
    rolling_sums = {
        f"{name}_{period}": coalesce(F.sum(name).over(window), lit(0))
        for name in ("written", "decided", "hits", "shipped", "tagged")
        for period, window in windows.items()
    }
    release_day = when(col("tagged") > 0, col("day"))
    durations = {
        "age": datediff("day", F.min("day").over(history_window)),
        "since_release": datediff("day", F.max(release_day).over(history_window)),
        "release_span": datediff(
            F.max(release_day).over(history_window),
            F.min(release_day).over(windows["year"]),
        ),
    }
    return materialize(
        daily_counts.withColumns(rolling_sums | durations).where(col("written") > 0)
    )


def train(daily_stats: DataFrame, cutoff: date, model_path: str) -> None:
    """Train on commits written before ``cutoff`` and save the model to ``model_path``, which must not exist yet."""
    train_df = daily_stats.where(col("day") < cutoff)
    regression.fit(
        train_df, _feature_columns(), col("in_time"), "binomial", cases=col("written")
    ).save(model_path)


def score(
    commits: DataFrame, daily_stats: DataFrame, start: date, end: date, model_path: str
) -> DataFrame:
    """Return the commits written in ``[start, end)`` with the ``probability`` predicted by the saved model."""
    period_stats = daily_stats.where((col("day") >= start) & (col("day") < end))
    predictions = regression.predict(
        regression.load(model_path), period_stats, _feature_columns(), "probability"
    )
    labelled = commits.where(in_period("commit_timestamp", start, end)).select(
        *COMMIT_KEY,
        to_day("commit_timestamp").alias("day"),
        is_released_within_horizon().alias("released_in_30"),
    )
    return join_lookup(labelled, predictions, DAY_KEY).select(
        *COMMIT_KEY, "released_in_30", "probability"
    )


def _feature_columns() -> list[Column]:
    days_since_release = col("since_release")
    avg_release_interval = try_divide(col("release_span"), col("tagged_year") - 1)
    historical_log_odds = [
        regression.smoothed_log_odds(col(f"hits_{period}"), col(f"decided_{period}"))
        for period in ("quarter", "year", "ever")
    ]
    return [
        *historical_log_odds,
        *[log1p(f"tagged_{period}") for period in LOOKBACK_DAYS],
        *[log1p(f"written_{period}") for period in LOOKBACK_DAYS],
        log1p(col("written_ever") - col("shipped_ever")),
        try_divide("shipped_ever", "written_ever"),
        log1p("age"),
        col("age").isNull(),
        days_since_release.isNull(),
        when(days_since_release.isNull(), log1p("written_ever")),
        log1p(days_since_release),
        avg_release_interval.isNull(),
        log1p(avg_release_interval),
        avg_release_interval - days_since_release <= HORIZON_DAYS,
    ]
