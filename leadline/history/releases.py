"""Compute release history sizes, release lineage and per-package commit attribution."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    lit,
    struct,
    unix_date,
    when,
)

from leadline.cluster import materialize
from leadline.functions.measures import integer_divide
from leadline.functions.ref_names import RELEASE_PATTERN, is_release, extract_package
from leadline.functions.times import to_day
from leadline.history.attribution import filter_dated_commits
from leadline.history.refs import get_dated_releases
from leadline.history.walks import build_commit_graph
from leadline.operators.graph.chains import first_parent_chains
from leadline.operators.graph.tips import history_totals
from leadline.operators.joins import join_lookup
from leadline.operators.ordering import with_previous
from leadline.schemas import COMMIT_KEY


def release_history_sizes(
    refs: DataFrame, commit_log: DataFrame, release_pattern: str = RELEASE_PATTERN
) -> DataFrame:
    """Count the commits reachable from each release, including undated commits and those in earlier releases."""
    tags = _select_release_tags(refs, release_pattern)
    sizes = history_totals(
        build_commit_graph(commit_log, tags),
        col("release_name").isNotNull(),
        history_size=lit(1),
    )
    return join_lookup(tags.distinct(), filter_dated_commits(sizes), COMMIT_KEY).select(
        "repo_name",
        "release_name",
        col("author_ts").alias("release_ts"),
        "history_size",
    )


def release_lineage(
    refs: DataFrame, commit_log: DataFrame, release_pattern: str = RELEASE_PATTERN
) -> DataFrame:
    """Link each release to the nearest release in its first-parent history, and flag it if it predates that release."""
    tags = _select_release_tags(refs, release_pattern)
    is_tagged = col("release_name").isNotNull() & col("author_ts").isNotNull()

    # Chains end at tagged commits, so each tagged commit's own chain starts from a synthetic node with its parents.
    is_start = col("is_start")
    start_flags = when(is_tagged, lit([False, True])).otherwise(lit([False]))
    graph = build_commit_graph(commit_log, tags).with_columns(
        is_start=explode(start_flags)
    )
    graph = graph.select(
        "repo_name",
        when(is_start, _synthetic_node_id("commit_hash"))
        .otherwise(col("commit_hash"))
        .alias("commit_hash"),
        F.slice("parents", 1, (is_start | ~is_tagged).cast("int")).alias("parents"),
        "author_ts",
        when(is_start, col("commit_hash")).alias("origin"),
        when(is_tagged & ~is_start, struct("release_name", "author_ts")).alias(
            "release"
        ),
    )
    start_nodes = (
        first_parent_chains(graph, col("release"))
        .rows()
        .where(col("origin").isNotNull())
    )
    start_nodes = start_nodes.select(
        "repo_name",
        col("origin").alias("commit_hash"),
        "author_ts",
        "chain_end",
        "chain_length",
    )
    return join_lookup(tags.distinct(), start_nodes, COMMIT_KEY).select(
        "repo_name",
        "release_name",
        col("author_ts").alias("release_ts"),
        col("chain_end.release_name").alias("previous_release"),
        when(col("chain_end").isNotNull(), col("chain_length") - 1).alias("distance"),
        (col("author_ts") < col("chain_end.author_ts")).alias("out_of_order"),
    )


def package_attribution(
    refs: DataFrame, commit_log: DataFrame, release_pattern: str = RELEASE_PATTERN
) -> DataFrame:
    """For each release, count the commits added since its package's previous release and average their lead time.

    Each release is added to the graph as a synthetic merge of its commit and the package's previous release.
    That merge's history is everything the package has released so far, so a release's metrics are the
    difference between two cumulative totals, and commits are never duplicated per package.

    The first parent is the previous merge, or a nonexistent node for a package's first release. A package's merges
    thus form their own chain and are numbered consecutively, so those that reach a commit form one contiguous range.
    """
    releases = get_dated_releases(refs, commit_log, release_pattern).withColumn(
        "package", extract_package("release_name")
    )
    order_by = ["author_ts", "release_name"]
    releases = materialize(
        with_previous(
            releases, ["repo_name", "package"], order_by, {"prior": "release_name"}
        )
    )
    merges = releases.select(
        "repo_name",
        _synthetic_node_id("release_name").alias("commit_hash"),
        array(coalesce(_synthetic_node_id("prior"), lit("^")), "commit_hash").alias(
            "parents"
        ),
        "author_ts",
        lit(True).alias("is_merge"),
    )
    epoch_day = unix_date(to_day("author_ts"))
    commit_day = when(col("is_merge").isNull(), epoch_day)
    graph = build_commit_graph(commit_log, merges)
    totals = materialize(
        history_totals(
            graph, col("is_merge"), commits=commit_day.isNotNull(), days=commit_day
        )
    )

    def select_totals(alias: str) -> DataFrame:
        return totals.select(
            "repo_name",
            col("commit_hash").alias("merge"),
            struct("commits", "days").alias(alias),
        )

    def delta(metric: str) -> Column:
        return col(f"after.{metric}") - coalesce(f"before.{metric}", lit(0))

    total_lead_days = delta("commits") * epoch_day - delta("days")
    return (
        releases.withColumn("merge", _synthetic_node_id("release_name"))
        .join(select_totals("after"), ["repo_name", "merge"])
        .withColumn("merge", coalesce(_synthetic_node_id("prior"), "release_name"))
        .join(select_totals("before"), ["repo_name", "merge"], "left")
        .select(
            "repo_name",
            "release_name",
            "package",
            delta("commits").alias("commit_count"),
            integer_divide(total_lead_days, delta("commits")).alias(
                "average_lead_time"
            ),
        )
    )


def _select_release_tags(refs: DataFrame, release_pattern: str) -> DataFrame:
    return refs.where(is_release(pattern=release_pattern)).select(
        *COMMIT_KEY, col("ref_name").alias("release_name")
    )


def _synthetic_node_id(col_name: str) -> Column:
    """Build a synthetic graph node ID that cannot collide with a commit hash."""
    return concat(lit("^"), col(col_name))
