"""The five standard delivery reports and their underlying detail views.

Each covers all repositories unless filtered by ``repo_name``. Counts are 0 when no rows match,
even if the requested repository or snapshot does not exist.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit, month

from leadline.functions.measures import is_released, lead_days, truncated_mean
from leadline.functions.times import (
    explode_months,
    in_months,
    month_label,
    to_month_start,
    trailing_year_bounds,
    utc_now,
)
from leadline.operators.joins import join_lookup
from leadline.schemas import BRANCHES, COMMIT_KEY, COMMITS, SNAPSHOT_KEY


def released_commits(commits: DataFrame) -> DataFrame:
    return commits.where(is_released())


def commit_lead_time(commits: DataFrame) -> DataFrame:
    """Return every released commit with its lead time, which can be negative due to clock skew."""
    return released_commits(commits).withColumn("lead_days", lead_days())


def branch_tip_status(branches: DataFrame, commits: DataFrame) -> DataFrame:
    """Return every snapshotted branch with its tip's current release status. Unknown tips are dropped."""
    tips = join_lookup(branches, commits, COMMIT_KEY)
    return tips.select(
        *BRANCHES.columns, *COMMITS.values, is_released().alias("tip_released")
    )


def active_branch_count(
    snapshots: DataFrame,
    branches: DataFrame,
    commits: DataFrame,
    repo_name: str | None = None,
    snapshot_id: int | None = None,
) -> DataFrame:
    """Count active branches per snapshot. In these reports, "active" means that the tip *is* released."""
    scope = {"repo_name": repo_name, "snapshot_id": snapshot_id}
    return _count_tips(
        snapshots, branches, commits.where(is_released()), scope, "active_branch_count"
    )


def inactive_branch_count(
    snapshots: DataFrame,
    branches: DataFrame,
    commits: DataFrame,
    repo_name: str | None = None,
    snapshot_id: int | None = None,
) -> DataFrame:
    """Count the branches whose tip is known and *not* released, per snapshot."""
    scope = {"repo_name": repo_name, "snapshot_id": snapshot_id}
    return _count_tips(
        snapshots,
        branches,
        commits.where(~is_released()),
        scope,
        "inactive_branch_count",
    )


def unreleased_commit_count(
    repos: DataFrame, commits: DataFrame, repo_name: str | None = None
) -> DataFrame:
    """Count unreleased commits per registered repository."""
    scope = {"repo_name": repo_name}
    unreleased_commits = _filter_by_scope(commits, scope).where(~is_released())
    counts = unreleased_commits.groupBy("repo_name").agg(
        count("*").alias("unreleased_commit_count")
    )
    return _get_report_keys(repos, scope).join(counts, "repo_name", "left").fillna(0)


def lead_time_by_month(commits: DataFrame, repo_name: str | None = None) -> DataFrame:
    """Compute the released commit count and mean lead time by month of the year, combining all years."""
    return (
        released_commits(_filter_by_scope(commits, {"repo_name": repo_name}))
        .groupBy("repo_name", month("release_timestamp").alias("month"))
        .agg(
            count("*").alias("commit_count"),
            truncated_mean(lead_days()).alias("average_lead_time"),
        )
    )


def month_spine(repos: DataFrame, as_of: date | None = None) -> DataFrame:
    """Build a date spine with one labelled row per repository and month of the trailing year."""
    months = repos.select(
        "repo_name", explode_months(*trailing_year_bounds(as_of or utc_now().date()))
    )
    return months.withColumn("month_label", month_label("month_start"))


def released_commits_trailing_year(
    repos: DataFrame,
    commits: DataFrame,
    as_of: date | None = None,
    repo_name: str | None = None,
) -> DataFrame:
    """Count the commits released in each month of the trailing year, with 0 for empty months."""
    return _aggregate_by_trailing_month(
        repos, commits, as_of, repo_name, count("*").alias("commit_count")
    ).fillna(0)


def lead_time_trailing_year(
    repos: DataFrame,
    commits: DataFrame,
    as_of: date | None = None,
    repo_name: str | None = None,
) -> DataFrame:
    """Compute the mean lead time for each month of the trailing year, with null for empty months."""
    return _aggregate_by_trailing_month(
        repos,
        commits,
        as_of,
        repo_name,
        truncated_mean(lead_days()).alias("average_lead_time"),
    )


def _aggregate_by_trailing_month(
    repos: DataFrame,
    commits: DataFrame,
    as_of: date | None,
    repo_name: str | None,
    agg_expr: Column,
) -> DataFrame:
    as_of = as_of or utc_now().date()
    scope = {"repo_name": repo_name}
    monthly_metrics = (
        _filter_by_scope(commits, scope)
        .where(in_months("release_timestamp", *trailing_year_bounds(as_of)))
        .groupBy("repo_name", to_month_start("release_timestamp").alias("month_start"))
        .agg(agg_expr)
    )
    return month_spine(_get_report_keys(repos, scope), as_of).join(
        monthly_metrics, ["repo_name", "month_start"], "left"
    )


def _count_tips(
    snapshots: DataFrame,
    branches: DataFrame,
    commits: DataFrame,
    scope: dict,
    count_column: str,
) -> DataFrame:
    commit_keys = _filter_by_scope(commits, {"repo_name": scope["repo_name"]}).select(
        *COMMIT_KEY
    )
    matched_branches = join_lookup(
        _filter_by_scope(branches, scope).drop("branch_name"),
        commit_keys,
        COMMIT_KEY,
        "left_semi",
    )
    counts = matched_branches.groupBy(*SNAPSHOT_KEY).agg(count("*").alias(count_column))
    return (
        _get_report_keys(snapshots, scope)
        .join(counts, SNAPSHOT_KEY, "left")
        .fillna(0, [count_column])
    )


def _filter_by_scope(df: DataFrame, scope: dict) -> DataFrame:
    for column, value in scope.items():
        if value is not None:
            df = df.where(col(column) == value)
    return df


def _get_report_keys(df: DataFrame, scope: dict) -> DataFrame:
    """Return the keys in ``df`` that match ``scope``, or a single row of the requested values if none match."""
    filters = {column: value for column, value in scope.items() if value is not None}
    df = _filter_by_scope(df, scope).select(*scope)
    if not filters:
        return df
    literals = [
        lit(value).cast(df.schema[column].dataType).alias(column)
        for column, value in filters.items()
    ]
    return (
        df.sparkSession.range(1)
        .select(*literals)
        .join(df, list(filters), "left")
        .select(*scope)
    )
