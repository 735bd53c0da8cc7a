"""Contract a history that is too large for one task, preserving reachability.

Within a block, commits reachable from exactly the same entries are equivalent, so a task merges them into
one representative, their leader. The result is another commit graph, much smaller for a narrow history.
If it is still too large, it is repartitioned and contracted again.
"""

from dataclasses import dataclass, replace
from itertools import pairwise

from leadline.cluster import materialize
from leadline.operators.graph.blocks import PLACEMENT_COLUMNS, Graph
from leadline.operators.graph.chains import first_parent_chains

# If a pass retains more than this fraction of the commits, the next pass switches to the other sort order.
POOR_CONTRACTION_RATIO = 0.5

# Contraction stops when two consecutive passes together retain more than this fraction of the commits.
STALLED_CONTRACTION_RATIO = 0.75


class PoorContractionError(Exception):
    """Raised when a pass of a trial contraction retains too many commits."""


@dataclass(frozen=True)
class Progress:
    """Tracks the size of the largest history, initially and after each pass. A trial aborts on its first poor pass."""

    sizes: tuple[int, ...] = ()
    is_trial: bool = False

    def reaching(self, graph: Graph) -> "Progress":
        if (
            self.is_trial
            and self.sizes
            and graph.large is not None
            and graph.largest > POOR_CONTRACTION_RATIO * self.sizes[-1]
        ):
            raise PoorContractionError
        return replace(self, sizes=(*self.sizes, graph.largest))

    @property
    def slowing(self) -> bool:
        return (
            len(self.sizes) > 1
            and self.sizes[-1] > STALLED_CONTRACTION_RATIO * self.sizes[-2]
        )

    @property
    def stalled(self) -> bool:
        return (
            len(self.sizes) > 2
            and self.sizes[-1] > STALLED_CONTRACTION_RATIO * self.sizes[-3]
        )

    def cut(self, graph: Graph) -> Graph:
        """Partition a contracted graph by author time or first-parent depth, switching after each poor pass.

        Time co-locates concurrent branches. Depth co-locates related commits with wrong or missing timestamps.
        """
        if graph.large is None:
            return graph
        poor_passes = sum(
            after > POOR_CONTRACTION_RATIO * before
            for before, after in pairwise(self.sizes)
        )
        if poor_passes % 2 == 0:
            return graph.cut("author_ts")
        depth_columns = ["chain_end", "chain_length"]
        with_depth = materialize(
            first_parent_chains(graph.cut("author_ts")).large.drop(*PLACEMENT_COLUMNS)
        )
        return (
            replace(graph, large=with_depth)
            .cut(*depth_columns)
            .transform(lambda df: df.drop(*depth_columns))
        )
