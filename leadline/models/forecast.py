"""Forecast each repository's released commits for the coming months.

A single log-scale regression across all repositories predicts monthly released commits from the past
year's activity and the backlog. Training examples come from earlier forecast origins (rolling origin).
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    col,
    count_if,
    expm1,
    greatest,
    lead,
    lit,
    log1p,
    posexplode,
    sqrt,
    when,
)

from leadline.cluster import materialize
from leadline.functions.times import explode_months, to_month_start, shift_month
from leadline.models import regression
from leadline.schemas import COMMITS

MONTH_KEY = ["repo_name", "month_start"]
LOOKBACK_MONTHS = (1, 3, 6, 12)
TRAINING_MONTHS = 12


def forecast_released_commits(
    commits: DataFrame, first_month: date, months: int = 3
) -> DataFrame:
    """Return ``forecast_commits`` and ``actual_commits`` for ``months`` months starting at ``first_month``.

    Covers repositories with released commits in the preceding year. The forecast uses only earlier data.
    """
    origin = shift_month(first_month, 0)
    examples = materialize(_build_forecast_examples(commits, origin, months))
    model = regression.fit(
        examples.where(col("target") < origin),
        _feature_columns(),
        log1p("actual_commits"),
        "gaussian",
    )
    return regression.predict(
        model,
        examples.where(col("month_start") == origin),
        _feature_columns(),
        "estimate",
    ).select(
        "repo_name",
        col("target").alias("month_start"),
        "actual_commits",
        expm1(greatest("estimate", lit(0.0))).alias("forecast_commits"),
    )


def _build_forecast_examples(
    commits: DataFrame, origin: date, months: int
) -> DataFrame:
    """Build features and a label for each repository, forecast origin (``month_start``) and ``target`` month."""
    first_origin = shift_month(origin, -TRAINING_MONTHS)
    repo_window = Window.partitionBy("repo_name").orderBy("month_start")
    window_columns = {
        f"{metric}_{lookback}": avg(log1p(metric)).over(
            repo_window.rowsBetween(-lookback, -1)
        )
        for metric in ("written", "released")
        for lookback in LOOKBACK_MONTHS
    }
    history_window = repo_window.rowsBetween(Window.unboundedPreceding, -1)
    window_columns["waiting"] = greatest(
        F.sum(col("written") - col("released")).over(history_window), lit(0)
    )
    window_columns["following"] = array(
        *[lead("released", offset).over(repo_window) for offset in range(months)]
    )
    return (
        _count_monthly_commits(
            commits, shift_month(first_origin, -13), shift_month(origin, months - 1)
        )
        .withColumns(window_columns)
        .where(
            col("month_start").between(first_origin, origin) & (col("released_12") > 0)
        )
        .select("*", posexplode("following").alias("ahead", "actual_commits"))
        .withColumn("target", add_months("month_start", "ahead"))
    )


def _count_monthly_commits(
    commits: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Count written and released commits per repository and month. The first month includes all earlier history."""
    events = commits.select(
        "repo_name", posexplode(array(*COMMITS.values)).alias("flow", "at")
    )
    counts = (
        events.dropna()
        .groupBy(
            "repo_name",
            greatest(to_month_start("at"), lit(first_month)).alias("month_start"),
        )
        .agg(
            count_if(col("flow") == 0).alias("written"),
            count_if(col("flow") == 1).alias("released"),
        )
    )
    calendar = (
        commits.select("repo_name")
        .distinct()
        .select("repo_name", explode_months(first_month, last_month))
    )
    return calendar.join(counts, MONTH_KEY, "left").fillna(0)


def _feature_columns() -> list[Column]:
    """Return the model features. They grow at most logarithmically with counts, which limits forecasts for outliers."""
    moving_averages = [
        col(f"{metric}_{lookback}")
        for metric in ("written", "released")
        for lookback in LOOKBACK_MONTHS
    ]
    log_backlog = log1p("waiting")
    is_first_month = col("ahead") == 0
    return [
        *moving_averages,
        log_backlog,
        log1p("written_3"),
        sqrt(col("written_3") * col("released_6")),
        col("ahead"),
        col("ahead") * col("written_1"),
        when(is_first_month, log_backlog),
        when(is_first_month, col("released_1")),
    ]
