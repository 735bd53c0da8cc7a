"""Compute which commits are reachable from a set of refs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from leadline.functions.ref_names import (
    MAIN_BRANCH,
    RELEASE_PATTERN,
    is_branch,
    is_release,
)
from leadline.operators.graph.blocks import GRAPH_COLUMNS, Graph
from leadline.operators.graph.labels import lowest_labels
from leadline.schemas import COMMIT_KEY


def build_commit_graph(commit_log: DataFrame, annotations: DataFrame) -> Graph:
    """Build a graph with one row per commit, taking the minimum of each non-key column of its ``annotations``.

    Annotations and commits are unioned and aggregated, so the single shuffle that partitions the graph
    into blocks also deduplicates rows and attaches the annotations.
    """
    combined = commit_log.select(*GRAPH_COLUMNS).unionByName(
        annotations.dropna(subset="commit_hash"), allowMissingColumns=True
    )
    merged = Graph.by_size(combined).merge_rows(
        *[F.min(name).alias(name) for name in combined.drop(*COMMIT_KEY).columns]
    )
    return merged.where(col("parents").isNotNull()).cut("author_ts")


def propagate_commit_labels(
    commit_log: DataFrame,
    annotations: DataFrame,
    label: Column | None = None,
    *extra_cols: Column
) -> DataFrame:
    """Propagate labels to ancestors and return every commit with the minimum label that reaches it.

    ``label`` defaults to the annotations' ``label`` column. Otherwise it and ``extra_cols`` are expressions
    over a commit and its annotations.
    """
    graph = build_commit_graph(commit_log, annotations)
    return lowest_labels(
        graph
        if label is None
        else graph.select(*GRAPH_COLUMNS, label.alias("label"), *extra_cols)
    ).rows()


def commit_range(
    refs: DataFrame, commit_log: DataFrame, include: Column, exclude: Column
) -> DataFrame:
    """Return the commits reachable from a ref matching ``include`` but not from any ref matching ``exclude``."""
    annotations = refs.where(include | exclude).select(
        *COMMIT_KEY, (~exclude).alias("label")
    )
    return (
        propagate_commit_labels(commit_log, annotations)
        .where("label")
        .select(*COMMIT_KEY, "author_ts")
    )


def commit_ancestors(
    refs: DataFrame, commit_log: DataFrame, ref_name: str = MAIN_BRANCH
) -> DataFrame:
    """Return all commits reachable from ``ref_name`` in each repository."""
    return commit_range(refs, commit_log, col("ref_name") == ref_name, lit(False))


def unreachable_commits(
    refs: DataFrame, commit_log: DataFrame, release_pattern: str = RELEASE_PATTERN
) -> DataFrame:
    """Return the commits unreachable from any release or branch, flagging those reachable from another ref."""
    annotations = refs.select(
        *COMMIT_KEY,
        (~is_branch()).alias("no_branch"),
        (~is_release(pattern=release_pattern)).alias("no_release")
    )
    is_non_root = col("no_branch") & (col("no_release") | col("author_ts").isNull())
    unreachable = propagate_commit_labels(commit_log, annotations, is_non_root).where(
        ~col("label").eqNullSafe(False)
    )
    return unreachable.select(
        *COMMIT_KEY, "author_ts", col("label").isNotNull().alias("held_by_other_ref")
    )
