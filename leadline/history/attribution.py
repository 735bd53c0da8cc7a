"""Attribute each commit to the earliest release that contains it, falling back to the oldest branch that does.

Containment depends only on reachability in the commit graph. A commit authored before a release may be merged
after it, and a release dated earlier than an ancestor release is also assigned that ancestor's commits.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, coalesce, col, explode, struct, when

from leadline.cluster import materialize
from leadline.functions.ref_names import RELEASE_PATTERN, is_branch, is_release, is_tag
from leadline.functions.times import to_warehouse_time
from leadline.history.walks import propagate_commit_labels
from leadline.operators.joins import join_lookup
from leadline.schemas import COMMIT_KEY


def attribute_commits(
    refs: DataFrame,
    commit_log: DataFrame,
    release_pattern: str = RELEASE_PATTERN,
    zone: str = "UTC",
) -> DataFrame:
    """Attribute each commit reachable from a root (a release or branch) to the highest-priority root that reaches it.

    Undated commits are included. The result has ``parents``, ``author_ts``, ``root_name``, ``is_release`` and
    ``root_ts``, plus two timestamps in warehouse format: ``commit_timestamp`` and ``release_timestamp``.
    The latter is null for commits attributed to a branch.
    """
    return _assign_commits_to_roots(refs, commit_log, release_pattern).select(
        *COMMIT_KEY,
        "parents",
        "author_ts",
        "label.root_name",
        (~col("label.is_branch")).alias("is_release"),
        "label.root_ts",
        to_warehouse_time("author_ts", zone).alias("commit_timestamp"),
        when(~col("label.is_branch"), to_warehouse_time("label.root_ts", zone)).alias(
            "release_timestamp"
        ),
    )


def _assign_commits_to_roots(
    refs: DataFrame, commit_log: DataFrame, release_pattern: str, *extra_cols: Column
) -> DataFrame:
    roots = _select_root_refs(refs, release_pattern).select(
        *COMMIT_KEY,
        when(is_tag(), col("ref_name")).alias("release_name"),
        when(is_branch(), col("ref_name")).alias("branch_name"),
    )
    return propagate_commit_labels(commit_log, roots, _root_label(), *extra_cols).where(
        col("label").isNotNull()
    )


def _select_root_refs(refs: DataFrame, release_pattern: str) -> DataFrame:
    return refs.where(is_release(pattern=release_pattern) | is_branch()).select(
        *COMMIT_KEY, "ref_name"
    )


def _root_label() -> Column:
    """Build a label for the highest-priority root pointing at a commit, as a struct that sorts in priority order.

    Embedding the root in the label avoids ranking the roots and joining them back to their commits.
    """
    is_undated = col("author_ts").isNull()
    release_name = when(~is_undated, col("release_name"))
    root_name = coalesce(release_name, "branch_name")
    sort_key = struct(
        release_name.isNull().alias("is_branch"),
        is_undated.alias("is_undated"),
        col("author_ts").alias("root_ts"),
        root_name.alias("root_name"),
    )
    return when(root_name.isNotNull(), sort_key)


def filter_dated_commits(commits: DataFrame) -> DataFrame:
    """Drop commits with no author timestamp. They propagate labels but are excluded from all reports."""
    return commits.where(col("author_ts").isNotNull())


def released_commits(
    refs: DataFrame,
    commit_log: DataFrame,
    release_pattern: str = RELEASE_PATTERN,
    zone: str = "UTC",
) -> DataFrame:
    """Return dated commits reachable from a release, each attributed to the earliest such release."""
    return filter_dated_commits(
        attribute_commits(refs.where(is_tag()), commit_log, release_pattern, zone)
    )


def unreleased_commits(
    refs: DataFrame,
    commit_log: DataFrame,
    release_pattern: str = RELEASE_PATTERN,
    zone: str = "UTC",
) -> DataFrame:
    """Return dated commits reachable only from branches, each attributed to the branch with the oldest tip."""
    return filter_dated_commits(
        attribute_commits(refs, commit_log, release_pattern, zone)
    ).where(~col("is_release"))


def count_commits_per_root(
    refs: DataFrame, commit_log: DataFrame, release_pattern: str = RELEASE_PATTERN
) -> DataFrame:
    """Count the dated commits attributed to each release and branch, including those with a count of zero.

    The traversal also identifies which refs point to known and dated commits, so the commit log is shuffled only once.
    """
    is_tip = coalesce("release_name", "branch_name").isNotNull()
    is_dated = col("author_ts").isNotNull().alias("is_dated")
    attributed = _assign_commits_to_roots(
        refs, commit_log, release_pattern, when(is_tip, col("commit_hash")).alias("tip")
    )
    partial_counts = materialize(
        attributed.groupBy("repo_name", "label.root_name", "tip", is_dated).count()
    )
    tips = partial_counts.select(
        "repo_name", col("tip").alias("commit_hash"), "is_dated"
    )
    counts = (
        partial_counts.where("is_dated")
        .groupBy("repo_name", "root_name")
        .agg(F.sum("count").alias("commit_count"))
    )
    return (
        join_lookup(_select_root_refs(refs, release_pattern), tips, COMMIT_KEY)
        .where(is_branch() | col("is_dated"))
        .groupBy("repo_name", col("ref_name").alias("root_name"))
        .agg(F.max(is_tag()).alias("is_release"))
        .join(counts, ["repo_name", "root_name"], "left")
        .fillna(0)
    )


def parent_edges(commits: DataFrame) -> DataFrame:
    """Return one edge per commit and distinct parent, including parents missing from ``commits``."""
    return commits.select(
        "repo_name",
        col("commit_hash").alias("commit_child_hash"),
        explode(array_distinct("parents")).alias("commit_parent_hash"),
    )
