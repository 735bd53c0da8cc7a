"""Model backtests. Each trains on historical data and returns its predictions alongside the actual outcomes."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from leadline.cluster import new_scratch_path
from leadline.functions.times import shift_month
from leadline.models import branch_idle, clusters, forecast, release_chance
from leadline.plans.common import AS_OF
from leadline.schemas import BRANCHES, COMMITS, RELEASES, SNAPSHOTS
from leadline.sources.tables import read_table, read_tables


def release_chance_model(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Predict the probability of release within 30 days for three months of commits with known labels at ``as_of``.

    The training data ends a month before the scoring window, so all training labels were known by the time the
    scored commits were authored. This prevents label leakage.
    """
    train_cutoff, score_start, score_end = (
        shift_month(as_of, months) for months in (-6, -5, -2)
    )
    commits, releases = read_tables(spark, folder, COMMITS, RELEASES)
    daily_stats = release_chance.build_daily_repo_stats(commits, releases)
    model_path = new_scratch_path(spark, "release-chance-model")
    release_chance.train(daily_stats, train_cutoff, model_path)
    return release_chance.score(
        commits, daily_stats, score_start, score_end, model_path
    )


def branch_idle_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that each branch in the second-to-last snapshot is unchanged in the latest one."""
    observations = branch_idle.build_branch_observations(
        *read_tables(spark, folder, SNAPSHOTS, BRANCHES)
    )
    model_path = new_scratch_path(spark, "branch-idle-model")
    branch_idle.train(observations, model_path)
    return branch_idle.score(observations, model_path)


def released_commits_forecast(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Forecast each repository's released commits for the three full months before ``as_of``, using earlier data."""
    return forecast.forecast_released_commits(
        read_table(spark, folder, COMMITS), shift_month(as_of, -3)
    )


def repo_delivery_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster repositories into four groups by their delivery metrics."""
    return clusters.cluster_repos_by_delivery(read_table(spark, folder, COMMITS))
