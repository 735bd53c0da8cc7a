"""Propagate labels from commits to all their ancestors. Every history traversal is built on this operator."""

from collections.abc import Callable
from contextlib import suppress
from dataclasses import replace
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    explode,
    get,
    least,
    lit,
    size,
)

from leadline.cluster import materialize
from leadline.operators.graph import kernels
from leadline.operators.graph.blocks import (
    GRAPH_COLUMNS,
    PLACEMENT_COLUMNS,
    Graph,
    per_block,
)
from leadline.operators.graph.contraction import PoorContractionError, Progress
from leadline.operators.graph.trunks import Trunk
from leadline.operators.joins import disable_broadcast
from leadline.schemas import COMMIT_KEY


class LabelStrategy(NamedTuple):
    """Functions that combine labels where paths converge, both in Arrow kernels and in Spark.

    ``spread`` and ``contract`` are the per-block propagation and contraction kernels. ``gather`` is the Spark
    aggregate and ``merge`` its pairwise equivalent. The operation must be commutative, associative and idempotent.
    """

    spread: Callable[[pa.Table], pa.Table]
    contract: Callable[[pa.Table], pa.Table]
    gather: Callable[[str], Column]
    merge: Callable[[Column, Column], Column]


MIN_LABEL_STRATEGY = LabelStrategy(
    kernels.spread_labels, kernels.contract_labelled, F.min, least
)


def lowest_labels(graph: Graph) -> Graph:
    """Set each commit's ``label`` to the minimum over the commit and all its descendants.

    A label is a number, string, timestamp or a flat struct of those, and is null for unlabelled commits. Other
    columns pass through unchanged.
    """
    return _with_min_boundary_labels(graph).transform(
        lambda blocks: per_block(blocks, MIN_LABEL_STRATEGY.spread)
    )


def lowest_labels_with_exits(graph: Graph) -> Graph:
    """Like ``lowest_labels``, but add the columns needed to find label boundaries. Struct labels are not supported.

    ``exits`` lists a commit's parents that have a different label, are missing or belong to another block. Parents
    referenced from another block are flagged with ``is_entered``.
    """

    def propagate_with_exits(blocks: DataFrame) -> DataFrame:
        is_entered = col("is_entry") if "is_entry" in blocks.columns else lit(False)
        blocks = blocks.withColumns(
            {"exits": lit(None).cast("array<string>"), "is_entered": is_entered}
        )
        return per_block(blocks, kernels.spread_to_exits)

    return _with_min_boundary_labels(graph).transform(propagate_with_exits)


def with_entry_labels(
    graph: Graph, strategy: LabelStrategy, progress: Progress
) -> Graph:
    """Assign final labels to the entry commits of large repositories, so each block can be processed independently."""
    if graph.large is None:
        return graph
    entry_labels = (
        _compute_entry_labels(graph, strategy, progress)
        .select(*COMMIT_KEY, "label")
        .dropna()
    )
    return _offer(graph, strategy, materialize(entry_labels))


def with_labels_by_trunk(
    graph: Graph,
    strategy: LabelStrategy,
    trunk: Trunk,
    expand_labels: Callable[[DataFrame], DataFrame] | None = None,
) -> Graph:
    """Like ``with_entry_labels``, for wide histories: propagate through side branches, trunk, then side branches again.

    A path that leaves the trunk and rejoins it carries no label that the trunk lacks, so three passes are exact.
    ``expand_labels`` may extend the labels entering the trunk with any that are guaranteed to reach the same commits.
    """
    seeds = materialize(
        graph.large.select(*COMMIT_KEY, "label").where(col("label").isNotNull())
    )
    null_label = lit(None).cast(seeds.schema["label"].dataType).alias("label")

    def propagate(subgraph: Graph, children: DataFrame) -> DataFrame:
        inherited = children.where(col("label").isNotNull()).select(
            "repo_name", explode("parents"), "label"
        )
        candidates = seeds.union(inherited)
        if expand_labels and subgraph is trunk.line:
            candidates = expand_labels(candidates)
        candidates = candidates.groupBy(*COMMIT_KEY).agg(
            strategy.gather("label").alias("label")
        )
        subgraph = _offer(
            subgraph.select(*GRAPH_COLUMNS, null_label), strategy, candidates
        )
        subgraph = subgraph.of_blocks(materialize(subgraph.large))
        return _spread(subgraph, strategy, Progress().reaching(subgraph)).large

    trunk_df = materialize(
        propagate(trunk.line, propagate(trunk.sides, graph.large.limit(0)))
    )
    sides_df = propagate(
        trunk.sides,
        trunk_df.withColumn("parents", F.slice("parents", 2, size("parents"))),
    )
    labelled = (
        trunk_df.unionByName(sides_df)
        .select(*seeds.columns)
        .where(col("label").isNotNull())
    )
    return _offer(graph, strategy, materialize(labelled))


def _with_min_boundary_labels(graph: Graph) -> Graph:
    """Add the minimum boundary labels that each block needs to be processed independently.

    Trunk decomposition shuffles every commit about ten times, so contraction is tried first even for wide histories.
    """
    if graph.is_wide:
        with suppress(PoorContractionError):
            return with_entry_labels(
                graph, MIN_LABEL_STRATEGY, Progress(is_trial=True).reaching(graph)
            )
        if trunk := Trunk.of(graph, lowest_labels):
            return with_labels_by_trunk(graph, MIN_LABEL_STRATEGY, trunk)
    return with_entry_labels(graph, MIN_LABEL_STRATEGY, Progress().reaching(graph))


def _offer(graph: Graph, strategy: LabelStrategy, labelled: DataFrame) -> Graph:
    """Merge the labels in ``labelled``, which must be unique per commit, into those of the large repositories."""
    candidates = labelled.select(*COMMIT_KEY, col("label").alias("_offer")).dropna()
    joined = graph.large.join(disable_broadcast(candidates), COMMIT_KEY, "left")
    label = strategy.merge(col("label"), col("_offer"))
    return replace(graph, large=joined.withColumn("label", label).drop("_offer"))


def _spread(graph: Graph, strategy: LabelStrategy, progress: Progress) -> Graph:
    return with_entry_labels(graph, strategy, progress).transform(
        lambda blocks: per_block(blocks, strategy.spread)
    )


def _compute_entry_labels(
    graph: Graph, strategy: LabelStrategy, progress: Progress
) -> DataFrame:
    """Label the contracted graph. It has one row per commit and includes all entry commits of large repositories."""
    contracted_df = (
        per_block(
            graph.large.select(*PLACEMENT_COLUMNS, *GRAPH_COLUMNS, "label"),
            strategy.contract,
        )
        .groupBy(*COMMIT_KEY)
        .agg(
            *[F.max(name).alias(name) for name in ("parents", "author_ts")],
            strategy.gather("label").alias("label"),
        )
        .where(col("parents").isNotNull())
    )
    contracted = Graph.by_size(materialize(contracted_df), contracted=True)
    progress = progress.reaching(contracted)
    if contracted.large is None or not progress.stalled:
        return _spread(progress.cut(contracted), strategy, progress).rows()
    labelled = propagate_labels_by_doubling(
        contracted.large, strategy.gather, strategy.merge
    )
    return replace(
        contracted, packed=per_block(contracted.packed, strategy.spread), large=labelled
    ).rows()


def propagate_labels_by_doubling(
    graph: DataFrame,
    aggregate: Callable[[str], Column],
    merge: Callable[[Column, Column], Column],
) -> DataFrame:
    """Propagate ``label`` by pointer doubling, using only joins, for graphs that contract poorly.

    ``aggregate`` aggregates labels and ``merge`` is its pairwise equivalent. Each iteration sends a
    commit's label to its parents and to a first-parent ancestor twice as far away as the previous one.
    Every iteration checks all edges, so the result is exact once no label changes.
    """
    first_parent = get("parents", 0)
    state = graph.withColumn("_jump", first_parent)
    while True:
        targets = explode(array_compact(array_append("parents", col("_jump"))))
        candidates = (
            state.where(col("label").isNotNull())
            .select("repo_name", targets.alias("commit_hash"), "label")
            .groupBy(*COMMIT_KEY)
            .agg(aggregate("label").alias("_offer"))
        )
        jumps = state.select(
            "repo_name", col("commit_hash").alias("_via"), col("_jump").alias("_onward")
        )
        merged = merge(col("label"), col("_offer"))
        # Commits without a jump target join on their own hash, which avoids skew on a null join key.
        state = materialize(
            state.join(disable_broadcast(candidates), COMMIT_KEY, "left")
            .withColumn("_via", coalesce("_jump", "commit_hash"))
            .join(disable_broadcast(jumps), ["repo_name", "_via"], "left")
            .withColumns(
                {"label": merged, "_changed": ~merged.eqNullSafe(col("label"))}
            )
            .select(*graph.columns, "_changed", col("_onward").alias("_jump"))
        )
        changed_count, jump_count = state.agg(
            count_if("_changed"), count("_jump")
        ).first()
        if not changed_count:
            return state.select(*graph.columns)
        if not jump_count:
            state = state.withColumn("_jump", first_parent)
