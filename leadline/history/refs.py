"""Classify, timestamp and rank Git refs. Duplicate input rows are counted once."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc, lit, when

from leadline.cluster import fits_broadcast, materialize
from leadline.functions.ref_names import (
    RELEASE_PATTERN,
    is_branch,
    is_release,
    is_tag,
    ref_kind,
)
from leadline.functions.times import to_warehouse_time
from leadline.operators.joins import join_lookup, prefilter_by_keys
from leadline.operators.ordering import with_row_number
from leadline.schemas import COMMIT_KEY


def select_refs(refs: DataFrame, condition: Column) -> DataFrame:
    return refs.where(condition).distinct()


def with_commit_time(refs: DataFrame, commit_log: DataFrame) -> DataFrame:
    """Add ``commit_known`` and the commit's ``author_ts``, which is null if the commit is missing or undated.

    Referenced commits are selected with an aggregation rather than a join, so the commit log is
    shuffled only once and heavily duplicated or heavily tagged commits do not cause skew.
    When the commit log is large, the refs are shuffled rather than broadcast: every task would
    otherwise hold them as a hash table of roughly ten times their stored size.
    """
    ref_keys = refs.select(*COMMIT_KEY, lit(True).alias("is_wanted"))
    commits = prefilter_by_keys(commit_log, ref_keys, COMMIT_KEY).select(
        *COMMIT_KEY, "author_ts", lit(True).alias("commit_known")
    )
    commit_times = (
        commits.unionByName(ref_keys, allowMissingColumns=True)
        .groupBy(*COMMIT_KEY)
        .agg(
            *[
                F.max(name).alias(name)
                for name in ("commit_known", "author_ts", "is_wanted")
            ]
        )
        .where("is_wanted")
        .drop("is_wanted")
    )
    joined = join_lookup(
        refs.distinct(),
        commit_times,
        COMMIT_KEY,
        "left",
        may_broadcast=fits_broadcast(commit_times),
    )
    return joined.fillna({"commit_known": False})


def classify_refs(
    refs: DataFrame, commit_log: DataFrame, release_pattern: str = RELEASE_PATTERN
) -> DataFrame:
    """Classify each ref as a branch, release, other tag or other, and add its commit's timestamp."""
    kind = ref_kind(pattern=release_pattern).alias("ref_kind")
    return with_commit_time(refs, commit_log).select(
        "repo_name", "ref_name", kind, "commit_hash", "commit_known", "author_ts"
    )


def get_dated_releases(
    refs: DataFrame, commit_log: DataFrame, release_pattern: str = RELEASE_PATTERN
) -> DataFrame:
    """Return the release tags that have a timestamp, which is always the tagged commit's author time."""
    tags = with_commit_time(refs.where(is_release(pattern=release_pattern)), commit_log)
    return tags.where(col("author_ts").isNotNull()).select(
        "repo_name",
        col("ref_name").alias("release_name"),
        "commit_hash",
        col("object_id").alias("ref_object_id"),
        "author_ts",
    )


def release_rows(
    refs: DataFrame,
    commit_log: DataFrame,
    time_zone: str = "UTC",
    release_pattern: str = RELEASE_PATTERN,
) -> DataFrame:
    """Build catalog rows for dated releases, with timestamps converted to the reporting ``time_zone``."""
    releases = get_dated_releases(refs, commit_log, release_pattern)
    return releases.withColumn(
        "release_timestamp", to_warehouse_time("author_ts", time_zone)
    )


def refs_by_date(refs: DataFrame, commit_log: DataFrame) -> DataFrame:
    """Rank branches and tags separately within each repository, from oldest to newest commit."""
    refs_with_time = with_commit_time(
        refs.where(is_branch() | is_tag()), commit_log
    ).select(
        "repo_name",
        "ref_name",
        when(is_branch(), "branch").otherwise("tag").alias("ref_kind"),
        "author_ts",
    )
    return with_row_number(
        refs_with_time,
        ["repo_name", "ref_kind"],
        [asc_nulls_last("author_ts"), "ref_name"],
        "date_rank",
    )


def get_root_refs(
    refs: DataFrame, commit_log: DataFrame, release_pattern: str = RELEASE_PATTERN
) -> DataFrame:
    """Return the refs that commits can be attributed to: releases on dated commits and branches on known commits."""
    refs_with_time = with_commit_time(
        refs.where(is_branch() | is_release(pattern=release_pattern)), commit_log
    )
    return refs_with_time.where(
        col("author_ts").isNotNull() | (is_branch() & col("commit_known"))
    ).select(
        "repo_name",
        col("ref_name").alias("root_name"),
        is_tag().alias("is_release"),
        "commit_hash",
        col("author_ts").alias("root_ts"),
    )


def rank_root_refs(
    refs: DataFrame, commit_log: DataFrame, release_pattern: str = RELEASE_PATTERN
) -> DataFrame:
    """Rank root refs by attribution priority: releases before branches, then oldest first."""
    order_by = [desc("is_release"), asc_nulls_last("root_ts"), "root_name"]
    return with_row_number(
        get_root_refs(refs, commit_log, release_pattern),
        ["repo_name"],
        order_by,
        "root_rank",
    )


def get_boundary_listing(ref_scans: DataFrame, latest: bool = True) -> DataFrame:
    """Return the rows of each repository's latest ref listing, or its earliest if ``latest`` is false."""
    scan_times = ref_scans.groupBy("repo_name").agg(
        (F.max if latest else F.min)("scanned_at").alias("scanned_at")
    )
    return join_lookup(ref_scans, scan_times, ["repo_name", "scanned_at"], "left_semi")


def distinct_repo_names(df: DataFrame) -> DataFrame:
    """Return the distinct repository names in ``df``, materialized so that the size estimate is accurate."""
    return materialize(df.select("repo_name").distinct())


def filter_by_repos(df: DataFrame, repo_names: DataFrame) -> DataFrame:
    return join_lookup(df, repo_names, ["repo_name"], "left_semi")
