"""Queries on the warehouse tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from leadline.cluster import new_scratch_path
from leadline.plans.common import AS_OF
from leadline.reports import backlog, branches, delivery, fleet, lead_time, releases
from leadline.schemas import (
    BRANCHES,
    COMMIT_EDGES,
    COMMITS,
    REFS,
    RELEASES,
    REPOS,
    SNAPSHOTS,
    WAREHOUSE_TABLES,
)
from leadline.sources.store import Store
from leadline.sources.tables import read_table, read_tables
from leadline.warehouse import audit


def active_branch_count(
    spark: SparkSession,
    folder: str,
    repo_name: str | None = None,
    snapshot_id: int | None = None,
) -> DataFrame:
    """Count the branches whose tip is released, per snapshot."""
    tables = read_tables(spark, folder, SNAPSHOTS, BRANCHES, COMMITS)
    return delivery.active_branch_count(*tables, repo_name, snapshot_id)


def inactive_branch_count(
    spark: SparkSession,
    folder: str,
    repo_name: str | None = None,
    snapshot_id: int | None = None,
) -> DataFrame:
    """Count the branches whose tip is not released, per snapshot."""
    tables = read_tables(spark, folder, SNAPSHOTS, BRANCHES, COMMITS)
    return delivery.inactive_branch_count(*tables, repo_name, snapshot_id)


def unreleased_commit_count(
    spark: SparkSession, folder: str, repo_name: str | None = None
) -> DataFrame:
    """Count unreleased commits per repository."""
    return delivery.unreleased_commit_count(
        *read_tables(spark, folder, REPOS, COMMITS), repo_name
    )


def lead_time_by_month(
    spark: SparkSession, folder: str, repo_name: str | None = None
) -> DataFrame:
    """Compute the released commit count and mean lead time by month of the year."""
    return delivery.lead_time_by_month(read_table(spark, folder, COMMITS), repo_name)


def released_commits_trailing_year(
    spark: SparkSession, folder: str, as_of: date = AS_OF, repo_name: str | None = None
) -> DataFrame:
    """Count released commits for each month of the trailing year."""
    return delivery.released_commits_trailing_year(
        *read_tables(spark, folder, REPOS, COMMITS), as_of, repo_name
    )


def lead_time_trailing_year(
    spark: SparkSession, folder: str, as_of: date = AS_OF, repo_name: str | None = None
) -> DataFrame:
    """Compute the mean lead time for each month of the trailing year."""
    return delivery.lead_time_trailing_year(
        *read_tables(spark, folder, REPOS, COMMITS), as_of, repo_name
    )


def month_spine(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """Build a monthly date spine of the trailing year per repository, for filling gaps in other reports."""
    return delivery.month_spine(read_table(spark, folder, REPOS), as_of)


def released_commits(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored commits that have a release timestamp."""
    return delivery.released_commits(read_table(spark, folder, COMMITS))


def commit_lead_time(spark: SparkSession, folder: str) -> DataFrame:
    """Return every released commit with its lead time in days."""
    return delivery.commit_lead_time(read_table(spark, folder, COMMITS))


def branch_tip_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return every snapshotted branch with the release status of its tip."""
    return delivery.branch_tip_status(*read_tables(spark, folder, BRANCHES, COMMITS))


def lead_time_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact lead time percentiles per repository and quarter."""
    return lead_time.lead_time_percentiles(read_table(spark, folder, COMMITS))


def approx_lead_time_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate lead time quantiles per month, across all repositories."""
    return lead_time.fleet_lead_time_quantiles(read_table(spark, folder, COMMITS))


def lead_time_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate lead time by repository and year, with subtotals."""
    return lead_time.lead_time_rollup(read_table(spark, folder, COMMITS))


def lead_time_rolling(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute the three-month rolling mean lead time and its prior-year value."""
    return lead_time.lead_time_rolling(read_table(spark, folder, COMMITS), as_of)


def lead_time_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a linear trend to each repository's lead times."""
    return lead_time.lead_time_trend(read_table(spark, folder, COMMITS))


def lead_time_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Find commits whose lead time is an outlier for their repository."""
    return lead_time.lead_time_anomalies(read_table(spark, folder, COMMITS))


def unreleased_backlog_by_month(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Count authored, released and still unreleased commits per month."""
    return backlog.backlog_by_month(read_table(spark, folder, COMMITS), as_of)


def unreleased_commit_aging(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Bucket unreleased commits by age."""
    return backlog.unreleased_commit_aging(read_table(spark, folder, COMMITS), as_of)


def time_to_release_survival(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Estimate the share of commits released within each horizon, treating unreleased commits as censored."""
    return backlog.time_to_release_survival(read_table(spark, folder, COMMITS), as_of)


def release_cadence(spark: SparkSession, folder: str) -> DataFrame:
    """Compute release frequency per repository and year."""
    return releases.release_cadence(read_table(spark, folder, RELEASES))


def release_batch_size(spark: SparkSession, folder: str) -> DataFrame:
    """Count the commits shipped per repository and release timestamp."""
    return releases.release_batch_size(
        *read_tables(spark, folder, COMMITS, COMMIT_EDGES, RELEASES)
    )


def patch_release_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the share of releases that are soon followed by a patch release."""
    return releases.patch_release_rate(read_table(spark, folder, RELEASES))


def package_latest_release(spark: SparkSession, folder: str) -> DataFrame:
    """Return the most recent version and the highest version of each package."""
    return releases.package_latest_release(read_table(spark, folder, RELEASES))


def release_tag_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Find release tags that were moved, recreated or deleted since they were stored."""
    return releases.release_tag_drift(*read_tables(spark, folder, RELEASES, REFS))


def branch_churn(spark: SparkSession, folder: str) -> DataFrame:
    """Count created, moved, unchanged and deleted branches between snapshots."""
    return branches.branch_churn(*read_tables(spark, folder, SNAPSHOTS, BRANCHES))


def branch_tip_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write the branch snapshots as an SCD Type 2 history table and read it back."""
    path = new_scratch_path(spark, "branch-tip-history")
    branches.branch_tip_history(
        *read_tables(spark, folder, SNAPSHOTS, BRANCHES)
    ).write.parquet(path)
    return spark.read.parquet(path)


def branch_lifetimes(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate branch lifetimes by repository and name prefix."""
    return branches.branch_lifetimes(*read_tables(spark, folder, SNAPSHOTS, BRANCHES))


def stale_branches(spark: SparkSession, folder: str) -> DataFrame:
    """Find branches idle for at least 90 days and flag those that are safe to delete."""
    return branches.stale_branches(
        *read_tables(spark, folder, SNAPSHOTS, BRANCHES, COMMITS)
    )


def branch_status_at_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Count each snapshot's branches by release status as of the snapshot time."""
    return branches.branch_status_at_snapshot(
        *read_tables(spark, folder, SNAPSHOTS, BRANCHES, COMMITS)
    )


def repo_scorecard(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """Summarize delivery metrics per repository, ranked by lead time."""
    return fleet.repo_scorecard(
        *read_tables(spark, folder, REPOS, RELEASES, COMMITS, SNAPSHOTS, BRANCHES),
        as_of
    )


def snapshot_health(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """Check each repository for snapshots that are overdue, empty or reference commits not yet loaded."""
    return fleet.snapshot_health(
        *read_tables(spark, folder, REPOS, SNAPSHOTS, BRANCHES, COMMITS), as_of
    )


def integrity_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows that violate each primary key, column and foreign key constraint in the warehouse."""
    return audit.integrity_violations(Store(spark, folder).require(*WAREHOUSE_TABLES))


def stored_release_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find commits whose stored release timestamp differs from the one derived from stored releases and edges."""
    return audit.stored_release_audit(
        *read_tables(spark, folder, COMMITS, COMMIT_EDGES, RELEASES)
    )
