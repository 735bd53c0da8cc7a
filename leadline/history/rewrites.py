"""Detect force pushes by comparing a branch's history before and after each move."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, explode, lit, struct, when

from leadline.cluster import materialize
from leadline.functions.ref_names import is_branch
from leadline.history.walks import build_commit_graph
from leadline.operators.graph.tips import history_totals
from leadline.operators.joins import join_lookup, prefilter_by_keys
from leadline.operators.ordering import with_row_number
from leadline.schemas import COMMIT_KEY, TIME

MOVE_KEY = ["repo_name", "branch_name", "listing_number"]


def merge_commit_logs(commit_log: DataFrame, later_log: DataFrame) -> DataFrame:
    """Union two commit logs, keeping the rows from ``commit_log`` for commits that appear in both."""
    new_commits = later_log.join(
        prefilter_by_keys(commit_log, later_log, COMMIT_KEY), COMMIT_KEY, "left_anti"
    )
    return commit_log.unionByName(materialize(new_commits))


def detect_branch_moves(*scans: DataFrame) -> DataFrame:
    """Find branches whose tip changed from ``old_commit`` to ``new_commit`` between consecutive ref listings.

    Each repository's listings are numbered from 1, ordered by position in ``scans``, then by ``scanned_at`` if present.
    """

    def with_listing_id(scan_index: int, scan: DataFrame) -> DataFrame:
        scanned_at = (
            col("scanned_at") if "scanned_at" in scan.columns else lit(None).cast(TIME)
        )
        return scan.select(
            *COMMIT_KEY,
            "ref_name",
            struct(lit(scan_index), scanned_at.alias("time")).alias("listing"),
        )

    refs = reduce(
        DataFrame.union,
        [with_listing_id(scan_index, scan) for scan_index, scan in enumerate(scans)],
    )
    listing_key = ["repo_name", "listing"]
    listing_numbers = with_row_number(
        refs.select(*listing_key).distinct(),
        ["repo_name"],
        ["listing"],
        "listing_number",
    )
    tips = join_lookup(
        refs.where(is_branch()), materialize(listing_numbers), listing_key
    )

    # Emit each tip twice: as the new commit of its own listing and as the old commit of the next.
    is_old = col("step") == 1
    return (
        tips.withColumn("step", explode(lit([0, 1])))
        .groupBy("repo_name", "ref_name", col("listing_number") + col("step"))
        .agg(
            *[
                F.max(when(condition, col("commit_hash")))
                for condition in (is_old, ~is_old)
            ]
        )
        .toDF(*MOVE_KEY, "old_commit", "new_commit")
        .where(col("old_commit") != col("new_commit"))
    )


def branch_rewrites(moves: DataFrame, commit_log: DataFrame) -> DataFrame:
    """Add exact ``commits_gained`` and ``commits_lost`` counts and a ``move_kind`` to each branch move.

    The kind is ``fast_forward`` if no commits are lost, ``rewind`` if none are gained, and ``rewrite`` otherwise. If
    either commit is missing, it is ``unknown`` and the counts are null. A synthetic merge of the two commits reaches
    the union of their histories, so both counts follow from three history sizes without enumerating any history.
    """
    moves = materialize(
        moves.withColumn("both", concat(lit("^"), "old_commit", lit(" "), "new_commit"))
    )
    endpoints = array("old_commit", "new_commit")
    merges = moves.select(
        "repo_name", col("both").alias("commit_hash"), endpoints.alias("parents")
    )
    tips = merges.unionByName(
        moves.select("repo_name", explode(endpoints).alias("commit_hash")),
        allowMissingColumns=True,
    )
    graph = build_commit_graph(commit_log, tips.withColumn("is_tip", lit(True)))
    is_commit = ~col("commit_hash").startswith("^")
    sizes = materialize(
        history_totals(graph, col("is_tip"), size=is_commit).drop("author_ts")
    )
    for col_name in ("old_commit", "new_commit", "both"):
        moves = join_lookup(
            moves,
            sizes.toDF("repo_name", col_name, f"{col_name}_size"),
            ["repo_name", col_name],
            "left",
        )
    old_size = col("old_commit_size")
    new_size = col("new_commit_size")
    union_size = when(old_size.isNotNull() & new_size.isNotNull(), col("both_size"))
    kind = (
        when(union_size.isNull(), "unknown")
        .when(union_size == new_size, "fast_forward")
        .when(union_size == old_size, "rewind")
    )
    return moves.select(
        *MOVE_KEY,
        "old_commit",
        "new_commit",
        (union_size - old_size).alias("commits_gained"),
        (union_size - new_size).alias("commits_lost"),
        kind.otherwise("rewrite").alias("move_kind"),
    )
