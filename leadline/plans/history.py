"""Queries over scanned Git history."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from leadline.cluster import materialize, new_scratch_path
from leadline.functions.ref_names import (
    MAIN_BRANCH,
    RELEASE_PATTERN,
    is_branch,
    is_release,
    is_tag,
    matches_fully,
)
from leadline.functions.times import to_warehouse_time
from leadline.history import (
    attribution,
    forks,
    mainline,
    objects,
    quality,
    refs,
    releases,
    rewrites,
    walks,
)
from leadline.plans.common import RUN_TIME, create_empty_store
from leadline.reports import delivery, fleet
from leadline.schemas import (
    COMMIT_KEY,
    COMMIT_LOG,
    GIT_OBJECTS,
    REF_SCANS,
    REFS,
    RESCAN_COMMITS,
    RESCAN_REFS,
)
from leadline.sources.tables import read_table, read_tables
from leadline.warehouse.attribution import refresh_attribution


def _read_history_tables(spark: SparkSession, folder: str) -> list[DataFrame]:
    return read_tables(spark, folder, REFS, COMMIT_LOG)


def branch_refs(spark: SparkSession, folder: str) -> DataFrame:
    """Return local branches, excluding remote and pull request refs."""
    return refs.select_refs(read_table(spark, folder, REFS), is_branch())


def tag_refs(spark: SparkSession, folder: str) -> DataFrame:
    """Return all tags."""
    return refs.select_refs(read_table(spark, folder, REFS), is_tag())


def release_tags(
    spark: SparkSession, folder: str, release_pattern: str = RELEASE_PATTERN
) -> DataFrame:
    """Return the tags that match the release pattern."""
    return refs.select_refs(
        read_table(spark, folder, REFS), is_release(pattern=release_pattern)
    )


def ref_commit_time(spark: SparkSession, folder: str) -> DataFrame:
    """Return each ref with the author timestamp of its commit, if available."""
    return refs.with_commit_time(*_read_history_tables(spark, folder)).select(
        *REFS.columns, "author_ts"
    )


def ref_classification(
    spark: SparkSession, folder: str, release_pattern: str = RELEASE_PATTERN
) -> DataFrame:
    """Classify each ref as a branch, release, other tag or other."""
    return refs.classify_refs(*_read_history_tables(spark, folder), release_pattern)


def release_rows(
    spark: SparkSession,
    folder: str,
    zone: str = "Europe/Berlin",
    release_pattern: str = RELEASE_PATTERN,
) -> DataFrame:
    """Return release tags as catalogue rows, with timestamps in the reporting time zone."""
    return refs.release_rows(
        *_read_history_tables(spark, folder), zone, release_pattern
    )


def refs_by_date(spark: SparkSession, folder: str) -> DataFrame:
    """Rank branches and tags separately by commit date, oldest first."""
    return refs.refs_by_date(*_read_history_tables(spark, folder))


def root_priority(
    spark: SparkSession, folder: str, release_pattern: str = RELEASE_PATTERN
) -> DataFrame:
    """Rank releases and branches by their priority for commit attribution."""
    return refs.rank_root_refs(*_read_history_tables(spark, folder), release_pattern)


def timestamp_rounding(
    spark: SparkSession, folder: str, zone: str = "UTC"
) -> DataFrame:
    """Return each commit's author timestamp and its warehouse value, rounded to the minute."""
    commit_times = (
        read_table(spark, folder, COMMIT_LOG)
        .select(*COMMIT_KEY, "author_ts")
        .distinct()
    )
    return commit_times.withColumn(
        "commit_timestamp", to_warehouse_time("author_ts", zone)
    )


def commit_ancestors(
    spark: SparkSession, folder: str, ref_name: str = MAIN_BRANCH
) -> DataFrame:
    """Return all commits reachable from ``ref_name``."""
    return walks.commit_ancestors(*_read_history_tables(spark, folder), ref_name)


def commit_range(
    spark: SparkSession,
    folder: str,
    wanted: str = MAIN_BRANCH,
    release_pattern: str = RELEASE_PATTERN,
) -> DataFrame:
    """Return unreleased commits: those reachable from ``wanted`` but from no ref matching ``release_pattern``."""
    name = col("ref_name")
    return walks.commit_range(
        *_read_history_tables(spark, folder),
        name == wanted,
        matches_fully(name, release_pattern)
    )


def unreachable_commits(
    spark: SparkSession, folder: str, release_pattern: str = RELEASE_PATTERN
) -> DataFrame:
    """Return the commits that are not reachable from any release or branch."""
    return walks.unreachable_commits(
        *_read_history_tables(spark, folder), release_pattern
    )


def release_attribution(
    spark: SparkSession,
    folder: str,
    release_pattern: str = RELEASE_PATTERN,
    zone: str = "UTC",
) -> DataFrame:
    """Attribute each commit to the earliest release that contains it."""
    released = attribution.released_commits(
        *_read_history_tables(spark, folder), release_pattern, zone
    )
    return released.select(
        *COMMIT_KEY, "commit_timestamp", "root_name", "release_timestamp"
    )


def branch_attribution(
    spark: SparkSession,
    folder: str,
    release_pattern: str = RELEASE_PATTERN,
    zone: str = "UTC",
) -> DataFrame:
    """Attribute each unreleased commit to the oldest branch that contains it."""
    unreleased = attribution.unreleased_commits(
        *_read_history_tables(spark, folder), release_pattern, zone
    )
    return unreleased.select(*COMMIT_KEY, "commit_timestamp", "root_name")


def commits_per_root(
    spark: SparkSession, folder: str, release_pattern: str = RELEASE_PATTERN
) -> DataFrame:
    """Count the commits attributed to each release or branch."""
    return attribution.count_commits_per_root(
        *_read_history_tables(spark, folder), release_pattern
    )


def commit_parent_edges(
    spark: SparkSession, folder: str, release_pattern: str = RELEASE_PATTERN
) -> DataFrame:
    """Return the parent edges of all dated commits reachable from a release or branch."""
    attributed = attribution.attribute_commits(
        *_read_history_tables(spark, folder), release_pattern
    )
    return attribution.parent_edges(attribution.filter_dated_commits(attributed))


def history_to_lead_time(
    spark: SparkSession,
    folder: str,
    release_pattern: str = RELEASE_PATTERN,
    zone: str = "UTC",
) -> DataFrame:
    """Compute the lead time report directly from raw history, bypassing the warehouse."""
    return delivery.lead_time_by_month(
        attribution.released_commits(
            *_read_history_tables(spark, folder), release_pattern, zone
        )
    )


def attribution_refresh(
    spark: SparkSession, folder: str, release_pattern: str = RELEASE_PATTERN
) -> DataFrame:
    """Store attribution for each repository's earliest scan, refresh it to the current refs and return the changes."""
    ref_scans, current, commit_log = read_tables(
        spark, folder, REF_SCANS, REFS, COMMIT_LOG
    )
    common_repos = materialize(
        ref_scans.select("repo_name")
        .distinct()
        .intersect(current.select("repo_name").distinct())
    )
    store = create_empty_store(spark)
    earliest = refs.get_boundary_listing(
        refs.filter_by_repos(ref_scans, common_repos), latest=False
    )
    refresh_attribution(store, materialize(earliest), commit_log, release_pattern)
    return refresh_attribution(
        store, refs.filter_by_repos(current, common_repos), commit_log, release_pattern
    )


def package_attribution(
    spark: SparkSession, folder: str, release_pattern: str = RELEASE_PATTERN
) -> DataFrame:
    """Return what each release adds since the previous release of the same package."""
    return releases.package_attribution(
        *_read_history_tables(spark, folder), release_pattern
    )


def release_lineage(
    spark: SparkSession, folder: str, release_pattern: str = RELEASE_PATTERN
) -> DataFrame:
    """Return each release with the release it is based on."""
    return releases.release_lineage(
        *_read_history_tables(spark, folder), release_pattern
    )


def release_history_size(
    spark: SparkSession, folder: str, release_pattern: str = RELEASE_PATTERN
) -> DataFrame:
    """Count all commits reachable from each release."""
    return releases.release_history_sizes(
        *_read_history_tables(spark, folder), release_pattern
    )


def mainline_integration(spark: SparkSession, folder: str) -> DataFrame:
    """Return the commit that integrated each change into the main branch."""
    return mainline.mainline_integration(*_read_history_tables(spark, folder))


def branch_ahead_behind(spark: SparkSession, folder: str) -> DataFrame:
    """Count how many commits each branch is ahead of and behind the main branch."""
    return mainline.branch_ahead_behind(*_read_history_tables(spark, folder))


def branch_merge_base(spark: SparkSession, folder: str) -> DataFrame:
    """Return each branch's merge base with the main branch."""
    return mainline.branch_merge_bases(*_read_history_tables(spark, folder))


def branch_rewrites(spark: SparkSession, folder: str) -> DataFrame:
    """Return branch moves between consecutive scans, with commits added and removed. Removals indicate a force push."""
    *scans, commit_log, rescan_log = read_tables(
        spark, folder, REF_SCANS, REFS, RESCAN_REFS, COMMIT_LOG, RESCAN_COMMITS
    )
    return rewrites.branch_rewrites(
        rewrites.detect_branch_moves(*scans),
        rewrites.merge_commit_logs(commit_log, rescan_log),
    )


def annotated_tag_peel(spark: SparkSession, folder: str) -> DataFrame:
    """Peel annotated tags to their final targets."""
    return objects.peel_tags(read_table(spark, folder, GIT_OBJECTS))


def history_quality(
    spark: SparkSession, folder: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Report missing timestamps, clock skew and shallow history per repository."""
    return quality.history_quality(read_table(spark, folder, COMMIT_LOG), run_time)


def fork_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Return pairs of repositories that share commits."""
    return forks.compute_fork_overlap(read_table(spark, folder, COMMIT_LOG))


def fork_families(spark: SparkSession, folder: str) -> DataFrame:
    """Return each repository with its fork family."""
    return forks.fork_families(read_table(spark, folder, COMMIT_LOG))


def approx_distinct_commits(spark: SparkSession, folder: str) -> DataFrame:
    """Write monthly sketches, then estimate distinct commit and repository counts from the stored sketches."""
    path = new_scratch_path(spark, "activity-sketches")
    fleet.monthly_activity_sketches(
        read_table(spark, folder, COMMIT_LOG)
    ).write.parquet(path)
    return fleet.distinct_activity(spark.read.parquet(path))
