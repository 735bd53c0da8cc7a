"""Split a wide history into its trunk and side branches, which contract well even when the full graph does not.

With thousands of concurrent branches, fork and merge edges cross every partition boundary. Nearly all of them start or
end on the trunk, the longest first-parent chain. Without those edges the trunk is a simple chain and the side branches
are mostly disconnected from each other. The choice of trunk affects only performance, never results.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    explode,
    lit,
    size,
    struct,
    when,
    xxhash64,
)

from leadline.cluster import materialize
from leadline.operators.graph.blocks import (
    GRAPH_COLUMNS,
    PLACEMENT_COLUMNS,
    Graph,
    with_entry_flag,
)
from leadline.operators.graph.chains import first_parent_chains
from leadline.operators.joins import join_lookup, disable_broadcast, with_lookup_value
from leadline.schemas import COMMIT_KEY

DEPTH_COLUMNS = ["chain_end", "chain_length"]

# Above this many entry commits per trunk commit, most cross-block edges end off the trunk, so splitting would not help.
MAX_ENTRIES_PER_COMMIT = 8


@dataclass(frozen=True)
class Trunk:
    """The commits of large repositories, split into the trunk (``line``) and side branches (``sides``).

    Both are independent graphs that include ``DEPTH_COLUMNS`` and treat a parent in the other graph as missing.
    """

    line: Graph
    sides: Graph

    @classmethod
    def of(
        cls, graph: Graph, propagate_min_labels: Callable[[Graph], Graph]
    ) -> "Trunk | None":
        """Split ``graph`` at its trunk, or return None if cross-block edges are not concentrated on the trunk.

        Partitioning by depth colocates first parents with their children, so the deepest chain is cheap to label.
        """
        chains = first_parent_chains(
            graph.select(*GRAPH_COLUMNS), xxhash64("commit_hash")
        )
        depths = materialize(chains.large.drop(*PLACEMENT_COLUMNS))
        tip = F.max(struct("chain_length", "commit_hash"))["commit_hash"].alias("_top")
        tips = materialize(
            depths.groupBy("repo_name").agg(tip, F.max("chain_length").alias("_length"))
        )
        if (
            MAX_ENTRIES_PER_COMMIT * (tips.agg(F.sum("_length")).first()[0] or 0)
            < graph.entry_share * graph.large_rows
        ):
            return None
        seed_columns = {
            "label": when(col("commit_hash") == col("_top"), True),
            "_merged": F.slice("parents", 2, size("parents")),
            "parents": F.slice("parents", 1, 1),
        }
        seeded = (
            with_lookup_value(depths, tips, "repo_name", "_top")
            .withColumns(seed_columns)
            .drop("_top")
        )
        labelled = propagate_min_labels(
            graph.of_blocks(replace(graph, large=seeded).cut(*DEPTH_COLUMNS).large)
        ).large
        on_trunk = col("label").isNotNull().alias("on_trunk")
        parents = concat("parents", "_merged").alias("parents")
        labelled = materialize(
            labelled.select(
                "block", *COMMIT_KEY, parents, "author_ts", *DEPTH_COLUMNS, on_trunk
            )
        )
        flagged = materialize(with_entry_flag(labelled, "on_trunk"))
        return cls(
            *[
                graph.of_blocks(flagged.where(cond).drop("on_trunk"))
                for cond in ("on_trunk", "NOT on_trunk")
            ]
        )

    def anchors(self, propagate_min_labels: Callable[[Graph], Graph]) -> DataFrame:
        """Return each commit with its ``DEPTH_COLUMNS`` and ``anchor``, the maximum trunk depth reachable from it.

        ``via`` distinguishes side branches that share an anchor. Anchors flow from parents to children, so they are
        propagated as labels over the side branches with all edges reversed.
        """
        trunk_df = self.line.large
        sides_df = self.sides.large
        trunk_depths = trunk_df.select(*COMMIT_KEY, col("chain_length").alias("height"))
        known_commits = trunk_depths.unionByName(
            sides_df.select(*COMMIT_KEY), allowMissingColumns=True
        )
        edges = sides_df.select("repo_name", explode("parents"), "commit_hash").toDF(
            *COMMIT_KEY, "child"
        )
        is_trunk_parent = col("height").isNotNull()
        anchor = struct((-col("height")).alias("drop"), xxhash64("child").alias("via"))
        edges_and_seeds = join_lookup(
            edges, known_commits, COMMIT_KEY, may_broadcast=False
        ).select(
            "repo_name",
            when(is_trunk_parent, col("child"))
            .otherwise(col("commit_hash"))
            .alias("commit_hash"),
            when(~is_trunk_parent, col("child")).alias("child"),
            when(is_trunk_parent, anchor).alias("label"),
        )
        commit_aggs = [
            F.min(name).alias(name)
            for name in ("block", "author_ts", *DEPTH_COLUMNS, "label")
        ]
        reversed_df = (
            edges_and_seeds.unionByName(sides_df, allowMissingColumns=True)
            .groupBy(*COMMIT_KEY)
            .agg(collect_list("child").alias("parents"), *commit_aggs)
        )
        anchored = propagate_min_labels(
            self.sides.of_blocks(with_entry_flag(materialize(reversed_df)))
        ).large
        return (
            anchored.select(
                *COMMIT_KEY, *DEPTH_COLUMNS, -col("label.drop"), "label.via"
            )
            .union(
                trunk_df.select(
                    *COMMIT_KEY,
                    *DEPTH_COLUMNS,
                    col("chain_length").alias("anchor"),
                    lit(None)
                )
            )
            .toDF(*COMMIT_KEY, *DEPTH_COLUMNS, "anchor", "via")
        )
