"""Resolve the end and length of chains, in which each node has at most one successor."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, lit, nvl2, size, struct

from leadline.cluster import materialize
from leadline.operators.graph import kernels
from leadline.operators.graph.blocks import Graph, per_block
from leadline.operators.joins import join_lookup, disable_broadcast
from leadline.schemas import COMMIT_KEY

CHAIN_COLUMNS = ["parents", "chain_end", "chain_length"]

# Unreferenced chain segments are pruned until a pass retains more than this fraction of the previous pass's rows.
PRUNING_RATIO_THRESHOLD = 0.75


def first_parent_chains(graph: Graph, value: Column | None = None) -> Graph:
    """Add ``chain_length``, the number of commits on each commit's first-parent path, and ``chain_end``.

    The length includes both endpoints, so it is 1 for a commit whose first parent is not in the graph.
    ``chain_end`` is the last commit's ``value``, which defaults to its hash.
    """
    chains = graph.with_columns(
        _parents=col("parents"),
        parents=F.slice("parents", 1, 1),
        chain_end=col("commit_hash") if value is None else value,
        chain_length=lit(1).cast("long"),
    ).transform(lambda blocks: per_block(blocks, kernels.jump_chains))
    if chains.large is not None:
        chains = replace(
            chains,
            large=_resolve_chains_across_blocks(
                materialize(chains.large), graph.large_rows
            ),
        )
    return chains.transform(
        lambda df: df.withColumn("parents", col("_parents")).drop("_parents")
    )


def resolve_chains_by_doubling(chains: DataFrame) -> DataFrame:
    """Resolve partial chains by pointer doubling, with a number of self-joins logarithmic in their length.

    Each row is a segment of ``chain_length`` nodes from ``commit_hash`` to ``chain_end``.
    ``parents`` references the next segment, if any.
    """
    chains = materialize(chains)
    while not chains.where(size("parents") > 0).isEmpty():
        chains = materialize(_extend_chains(chains, chains))
    return chains


def _resolve_chains_across_blocks(segments: DataFrame, num_rows: int) -> DataFrame:
    """Resolve cross-block chains, recursing only on segments that others reference. This quickly prunes short branches."""
    referenced_keys = segments.select(
        "repo_name", explode("parents").alias("commit_hash")
    ).distinct()
    successors = segments.select(*COMMIT_KEY, *CHAIN_COLUMNS).join(
        disable_broadcast(referenced_keys), COMMIT_KEY, "left_semi"
    )
    entries = Graph.by_size(materialize(successors), contracted=True)
    if (large := entries.large) is not None:
        if entries.large_rows > PRUNING_RATIO_THRESHOLD * num_rows:
            large = resolve_chains_by_doubling(large)
        else:
            large = _resolve_chains_across_blocks(
                materialize(_extend_chains(large, large)), entries.large_rows
            )
    resolved = replace(
        entries, packed=per_block(entries.packed, kernels.jump_chains), large=large
    )
    return _extend_chains(segments, materialize(resolved.rows()))


def _extend_chains(chains: DataFrame, successors: DataFrame) -> DataFrame:
    successor_lookup = successors.select(
        "repo_name",
        col("commit_hash").alias("_next"),
        struct(*CHAIN_COLUMNS).alias("_onward"),
    )
    unresolved = chains.withColumn("_next", explode("parents"))
    extended = join_lookup(
        unresolved,
        successor_lookup,
        ["repo_name", "_next"],
        "left",
        may_broadcast=False,
    )
    extended = extended.withColumns(
        {
            "parents": coalesce("_onward.parents", array().cast("array<string>")),
            "chain_end": nvl2("_onward", "_onward.chain_end", "chain_end"),
            "chain_length": col("chain_length")
            + coalesce("_onward.chain_length", lit(0)),
        }
    )
    return chains.where(size("parents") == 0).unionByName(
        extended.select(*chains.columns)
    )
