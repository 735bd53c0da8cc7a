"""Arrow kernels that process one block of commits within a task. Cross-block edges are resolved in Spark."""

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A set of integers encoded as sorted half-open intervals (runs): [start, end, start, end, ...].
Runs = Sequence[int]

# The tip number reserved for the base, and sentinels below and above every value that a run can contain.
BASE_NUMBER = 0
BELOW_ALL, ABOVE_ALL = -1, 1 << 62


class _ParentEdges:
    """A block's child-to-parent edges, stored as parallel arrays with one element per edge.

    ``child`` and ``parent`` are row indices; ``parent`` is -1 if the parent is outside the block.
    ``target`` is a unique ID for each distinct parent, whether inside or outside the block.
    """

    def __init__(self, block: pa.Table):
        self.size = block.num_rows
        parents = block["parents"].combine_chunks()
        self.parent_hash = parents.flatten()
        self.child = parents.value_parent_indices().to_numpy()
        repo_ids = _dictionary_encode(block["repo_name"].combine_chunks())
        hash_ids = _dictionary_encode(
            pa.concat_arrays([block["commit_hash"].combine_chunks(), self.parent_hash])
        )
        keys = np.concatenate([repo_ids, repo_ids[self.child]]) << 32 | hash_ids
        _, first_indices, key_ids = np.unique(
            keys, return_index=True, return_inverse=True
        )
        self.target = first_indices[key_ids[self.size :]]
        is_internal = self.target < self.size
        self.parent = np.where(is_internal, self.target, -1)
        self._inner = self.parent[is_internal].tolist()
        self._start = np.searchsorted(
            self.child[is_internal], np.arange(self.size + 1)
        ).tolist()

    def parents_of(self, row: int) -> list[int]:
        return self._inner[self._start[row] : self._start[row + 1]]

    def first_parents(self) -> np.ndarray:
        """Return a boolean mask of the first-parent edges."""
        return np.diff(self.child, prepend=-1) != 0

    def listed(self, edge_mask: np.ndarray) -> pa.ListArray:
        """Return each row's list of parent hashes, restricted to the edges in ``edge_mask``."""
        edge_indices = np.flatnonzero(edge_mask)
        offsets = np.searchsorted(self.child[edge_indices], np.arange(self.size + 1))
        return pa.ListArray.from_arrays(offsets, self.parent_hash.take(edge_indices))

    def reached_from(self, sources: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Yield ``(row, bits, leader)`` for each commit reachable from ``sources``, children first.

        Bit ``i`` is set if the commit is reachable from ``sources[i]``. A commit with the same bitset as
        one of its children inherits that child's leader; any other commit is its own leader.
        """
        bit_by_row = {row: bit for bit, row in enumerate(sources.tolist())}
        propagated = {}
        for row in self.children_first():
            bits, leader = propagated.pop(row, (0, row))
            if row in bit_by_row:
                bits, leader = bits | 1 << bit_by_row[row], row
            if bits:
                yield row, bits, leader
            for parent in self.parents_of(row):
                parent_bits = propagated.get(parent, (0, parent))[0]
                merged_bits = parent_bits | bits
                if merged_bits == bits:
                    propagated[parent] = (bits, leader)
                elif merged_bits != parent_bits:
                    propagated[parent] = (merged_bits, parent)

    def children_first(self) -> Iterator[int]:
        """Yield all rows in topological order, children before parents."""
        in_degree = np.bincount(
            self.parent[self.parent >= 0], minlength=self.size
        ).tolist()
        ready = [row for row, degree in enumerate(in_degree) if not degree]
        while ready:
            yield (row := ready.pop())
            for parent in self.parents_of(row):
                in_degree[parent] -= 1
                if not in_degree[parent]:
                    ready.append(parent)

    def leaders(self, sources: np.ndarray) -> np.ndarray:
        """Return each row's leader, or -1 if the row is unreachable from ``sources``."""
        leaders = [-1] * self.size
        for row, _, leader in self.reached_from(sources):
            leaders[row] = leader
        return np.array(leaders)


def split_batches_into_blocks(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Group every ``size`` rows into a block with its first row's ID. ``exits`` lists the parents outside the block."""
    for block in _iter_chunks(batches, size):
        edges = _ParentEdges(block)
        exits = edges.listed(edges.parent < 0)
        yield from _replace(
            block, block=pa.repeat(block["block"][0], edges.size), exits=exits
        ).to_batches()


def spread_labels(block: pa.Table) -> pa.Table:
    """Assign each commit the minimum ``label`` among itself and its descendants in the block."""
    edges = _ParentEdges(block)
    labels = block["label"].combine_chunks()
    seeds = _true_indices(labels.is_valid())
    seed_by_row = [None] * edges.size
    for seed in seeds[_sort_order(labels.take(seeds))].tolist():
        stack = [seed]
        while stack:
            row = stack.pop()
            if seed_by_row[row] is None:
                seed_by_row[row] = seed
                stack += edges.parents_of(row)
    return _replace(block, label=labels.take(pa.array(seed_by_row, pa.int64())))


def spread_to_exits(block: pa.Table) -> pa.Table:
    """Propagate scalar labels and set ``exits`` to the parents that are outside the block or have a different label."""
    block = spread_labels(block)
    edges = _ParentEdges(block)
    label_ids = (
        block["label"]
        .combine_chunks()
        .dictionary_encode(null_encoding="encode")
        .indices.to_numpy()
    )
    return _replace(
        block,
        exits=edges.listed(
            (edges.parent < 0) | (label_ids[edges.parent] != label_ids[edges.child])
        ),
    )


def jump_chains(block: pa.Table) -> pa.Table:
    """Extend each commit's first-parent chain as far as possible within the block, using pointer jumping."""
    edges = _ParentEdges(block)
    next_row = np.full(edges.size, -1)
    is_first_parent = edges.first_parents()
    next_row[edges.child[is_first_parent]] = edges.parent[is_first_parent]
    end_row = np.arange(edges.size)
    length = block["chain_length"].to_numpy().copy()
    while (active := np.flatnonzero(next_row >= 0)).size:
        targets = next_row[active]
        length[active], end_row[active], next_row[active] = (
            length[active] + length[targets],
            end_row[targets],
            next_row[targets],
        )
    ends = block.select(["parents", "chain_end"]).take(end_row)
    return _replace(
        block,
        parents=ends["parents"],
        chain_end=ends["chain_end"],
        chain_length=pa.array(length),
    )


def contract(block: pa.Table, weights: list[str]) -> pa.Table:
    """Contract the commits reachable from ``is_entry`` commits into their leaders, merging edges and summing weights."""
    edges = _ParentEdges(block)
    leaders = edges.leaders(_true_indices(block["is_entry"]))
    leader_rows = np.flatnonzero(leaders == np.arange(edges.size))

    # An edge to a non-leader is redundant: every entry that reaches that commit also reaches its leader.
    source = leaders[edges.child]
    is_exit_or_leader = (edges.parent < 0) | (leaders[edges.parent] == edges.parent)
    retained_edges = np.flatnonzero((source >= 0) & is_exit_or_leader)

    # Deduplicate each leader's parents and sort first parents ahead of the others.
    retained_edges = retained_edges[
        np.unique(
            source[retained_edges] << 32 | edges.target[retained_edges],
            return_index=True,
        )[1]
    ]
    retained_edges = retained_edges[
        np.lexsort([~edges.first_parents()[retained_edges], source[retained_edges]])
    ]
    offsets = np.searchsorted(
        source[retained_edges], np.append(leader_rows, edges.size)
    )
    sums = _sum_weights_by_leader(block, leaders, weights)[leader_rows]
    return _replace(
        block.take(leader_rows),
        parents=pa.ListArray.from_arrays(
            offsets, edges.parent_hash.take(retained_edges)
        ),
        **{name: pa.array(sums[:, index]) for index, name in enumerate(weights)},
    )


def contract_labelled(block: pa.Table) -> pa.Table:
    """Return the labelled leaders, plus one message row per exit edge that propagates the child's label to the parent."""
    block = spread_labels(block)
    edges = _ParentEdges(block)
    exit_edges = np.flatnonzero(edges.parent < 0)
    null_columns = {
        name: pa.nulls(len(exit_edges), block[name].type)
        for name in ("parents", "author_ts")
    }
    messages = _replace(
        block.take(edges.child[exit_edges]),
        commit_hash=edges.parent_hash.take(exit_edges),
        **null_columns,
    )
    return pa.concat_tables([contract(block, []), messages])


def sum_ancestor_weights(block: pa.Table, weights: list[str]) -> pa.Table:
    """For each ``is_tip`` commit, sum the weights over the commit and its ancestors."""
    edges = _ParentEdges(block)
    tips = _true_indices(block["is_tip"])
    sums = _sum_weights_by_leader(block, edges.leaders(tips), weights)
    # Accumulate by byte position and byte value of the bitsets, which handles eight tips at a time.
    histogram = np.zeros((len(tips) // 8 + 1, 256, len(weights)), np.int64)
    for row, bits, leader in edges.reached_from(tips):
        if leader == row:
            byte_values = _bitset_to_bytes(bits)
            positions = np.flatnonzero(byte_values != 0)
            histogram[positions, byte_values[positions]] += sums[row]
    has_bit = np.arange(256) >> np.arange(8)[:, None] & 1
    totals = (has_bit @ histogram).reshape(-1, len(weights))[: len(tips)]
    tip_commits = block.select(
        ["repo_name", "commit_hash", "author_ts", *weights]
    ).take(tips)
    return _replace(
        tip_commits,
        **{name: pa.array(totals[:, index]) for index, name in enumerate(weights)},
    )


def find_merge_bases(block: pa.Table) -> pa.Table:
    """For each ``is_tip`` commit, find its merge bases (lowest common ancestors) with the ``is_base`` commit."""
    edges = _ParentEdges(block)
    sources = _true_indices(pc.or_(block["is_tip"], block["is_base"]))
    tip_mask, base_mask = (
        _flags_to_bitset(block[flag].to_numpy()[sources])
        for flag in ("is_tip", "is_base")
    )
    covered_bits, tip_rows, base_rows = {}, [], []
    for row, bits, _ in edges.reached_from(sources):
        if bits & base_mask:
            if new_tips := bits & tip_mask & ~covered_bits.pop(row, 0):
                tip_rows += sources[_bitset_to_indices(new_tips)].tolist()
                base_rows += [row] * new_tips.bit_count()
            for parent in edges.parents_of(row):
                covered_bits[parent] = covered_bits.get(parent, 0) | bits
    tip_commits = block.select(["repo_name", "commit_hash"]).take(
        np.array(tip_rows, np.int64)
    )
    merge_bases = block.select(["commit_hash", "author_ts"]).take(
        np.array(base_rows, np.int64)
    )
    return tip_commits.append_column(
        "base_hash", merge_bases["commit_hash"]
    ).append_column("base_ts", merge_bases["author_ts"])


def spread_runs(block: pa.Table) -> pa.Table:
    """Set each commit's ``label`` to the union of its own runs and those of its descendants in the block."""
    return _replace(
        block,
        label=_runs_to_array(_compute_reachability_runs(block, _ParentEdges(block))),
    )


def contract_runs(block: pa.Table) -> pa.Table:
    """Return the leaders with their runs, plus one message row per parent outside the block with its children's runs."""
    edges = _ParentEdges(block)
    runs = _compute_reachability_runs(block, edges)
    leaders = contract(block.append_column("row", pa.array(np.arange(edges.size))), [])
    labels = _runs_to_array([runs[row] for row in leaders["row"].to_pylist()])
    return pa.concat_tables(
        [
            _replace(leaders.drop_columns("row"), label=labels),
            _propagate_runs_to_parents(block, edges, runs),
        ]
    )


def compute_weight_deltas(block: pa.Table, weights: list[str]) -> pa.Table:
    """Return the change in the block's reachable weights at each tip ``number``, relative to the previous number."""
    runs = _compute_reachability_runs(block, _ParentEdges(block))
    # Runs are propagated by reference, so commits sharing the same object are in one repository and can be grouped.
    leader_by_id = {}
    leaders = np.array(
        [
            leader_by_id.setdefault(id(row_runs), row) if row_runs else -1
            for row, row_runs in enumerate(runs)
        ]
    )
    leader_rows = list(leader_by_id.values())
    rows = np.repeat(
        np.array(leader_rows, np.int64), [len(runs[row]) for row in leader_rows]
    )
    deltas = _sum_weights_by_leader(block, leaders, weights)[rows]
    deltas[1::2] *= -1
    tip_numbers = pa.array(
        [bound for row in leader_rows for bound in runs[row]], pa.int64()
    )
    return pa.table(
        [block["repo_name"].take(rows), tip_numbers, *deltas.T],
        ["repo_name", "number", *weights],
    )


def find_merge_base_candidates(block: pa.Table) -> pa.Table:
    """Label each ancestor of the base with the tips that reach it but no in-block child that is also such an ancestor.

    A child in another block can still rule a candidate out; that block emits its runs in a row with null ``parents``.
    """
    edges = _ParentEdges(block)
    common_runs = [
        runs if runs and runs[0] == BASE_NUMBER else None
        for runs in _compute_reachability_runs(block, edges)
    ]
    child_runs = defaultdict(list)
    for child, parent in zip(edges.child.tolist(), edges.parent.tolist()):
        if common_runs[child]:
            child_runs[parent].append(common_runs[child])
    tips_by_row = {
        row: new_tips
        for row, runs in enumerate(common_runs)
        if runs and (new_tips := _subtract_runs(runs, _union_runs(child_runs[row])))
    }
    candidates = _replace(
        block.take(np.array(list(tips_by_row), np.int64)),
        label=_runs_to_array(list(tips_by_row.values())),
    )
    return pa.concat_tables(
        [candidates, _propagate_runs_to_parents(block, edges, common_runs)]
    )


def _compute_reachability_runs(
    block: pa.Table, edges: _ParentEdges
) -> list[Runs | None]:
    seeds = _true_indices(block["label"].is_valid())
    propagated = defaultdict(
        list,
        zip(
            seeds.tolist(),
            ([seed_runs] for seed_runs in block["label"].take(seeds).to_pylist()),
        ),
    )
    runs = [None] * edges.size
    for row in edges.children_first():
        if row in propagated:
            runs[row] = _union_runs(propagated.pop(row))
            for parent in edges.parents_of(row):
                propagated[parent].append(runs[row])
    return runs


def _propagate_runs_to_parents(
    block: pa.Table, edges: _ParentEdges, runs: list[Runs | None]
) -> pa.Table:
    edges_by_parent = defaultdict(list)
    for edge in np.flatnonzero(edges.parent < 0).tolist():
        if runs[edges.child[edge]]:
            edges_by_parent[edges.target[edge]].append(edge)
    first_edges = np.array(
        [exit_edges[0] for exit_edges in edges_by_parent.values()], np.int64
    )
    labels = _runs_to_array(
        [
            _union_runs([runs[row] for row in edges.child[exit_edges]])
            for exit_edges in edges_by_parent.values()
        ]
    )
    null_columns = {
        name: pa.nulls(len(first_edges), block[name].type)
        for name in ("parents", "author_ts")
    }
    children = block.take(edges.child[first_edges])
    return _replace(
        children,
        commit_hash=edges.parent_hash.take(first_edges),
        label=labels,
        **null_columns,
    )


def _union_runs(run_sets: list[Runs]) -> Runs:
    """Merge interval sets. With starts and ends sorted separately, a gap occurs wherever an end precedes the next start."""
    if len(run_sets) < 2:
        return run_sets[0] if run_sets else []
    starts, ends = (
        sorted(bound for runs in run_sets for bound in runs[offset::2])
        for offset in (0, 1)
    )
    gaps = [
        bound
        for end, start in zip(ends, starts[1:])
        if end < start
        for bound in (end, start)
    ]
    return [starts[0], *gaps, ends[-1]]


def _subtract_runs(runs: Runs, excluded: Runs) -> Runs:
    """Return the set difference as ``~(~runs | excluded)``. Adding or stripping the sentinel bounds complements a set."""
    return (
        []
        if runs is excluded
        else _union_runs([[BELOW_ALL, *runs, ABOVE_ALL], excluded])[1:-1]
    )


def _runs_to_array(run_sets: list[Runs | None]) -> pa.Array:
    return pa.array(run_sets, pa.list_(pa.int64()))


def _iter_chunks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    buffered = []
    for batch in batches:
        table = pa.Table.from_batches([*buffered, batch])
        while table.num_rows >= size:
            yield table.slice(0, size)
            table = table.slice(size)
        buffered = table.to_batches() if table.num_rows else []
    if buffered:
        yield pa.Table.from_batches(buffered)


def _dictionary_encode(values: pa.Array) -> np.ndarray:
    return values.dictionary_encode().indices.to_numpy().astype(np.int64)


def _sort_order(values: pa.Array) -> np.ndarray:
    """Return sort indices that match Spark's ordering: structs field by field, nulls first."""
    fields = pa.table({"value": values}).flatten()
    sort_keys = [(index, "ascending") for index in range(fields.num_columns)]
    return pc.sort_indices(fields, sort_keys, null_placement="at_start").to_numpy()


def _true_indices(flags: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.flatnonzero(flags.to_numpy(zero_copy_only=False))


def _flags_to_bitset(flags: np.ndarray) -> int:
    return int.from_bytes(np.packbits(flags, bitorder="little").tobytes(), "little")


def _bitset_to_bytes(bits: int) -> np.ndarray:
    return np.frombuffer(
        bits.to_bytes((bits.bit_length() + 7) // 8, "little"), np.uint8
    )


def _bitset_to_indices(bits: int) -> np.ndarray:
    return np.flatnonzero(
        np.unpackbits(_bitset_to_bytes(bits), bitorder="little").view(bool)
    )


def _sum_weights_by_leader(
    block: pa.Table, leaders: np.ndarray, weights: list[str]
) -> np.ndarray:
    sums = np.zeros((block.num_rows, len(weights)), np.int64)
    is_reachable = leaders >= 0
    for index, name in enumerate(weights):
        np.add.at(
            sums[:, index], leaders[is_reachable], block[name].to_numpy()[is_reachable]
        )
    return sums


def _replace(table: pa.Table, /, **columns: pa.Array) -> pa.Table:
    schema = pa.schema([field.with_nullable(True) for field in table.schema])
    return pa.table(
        [columns.get(name, table[name]) for name in schema.names], schema=schema
    )
