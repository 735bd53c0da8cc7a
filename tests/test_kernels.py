"""Property-based tests for the block kernels on random graphs. These run without Spark."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from leadline.operators.graph import kernels
from tests import graphs

SCHEMA = pa.schema(
    {
        "repo_name": pa.string(),
        "commit_hash": pa.string(),
        "parents": pa.list_(pa.string()),
        "author_ts": pa.timestamp("us"),
        "label": pa.int64(),
        "weight": pa.int64(),
        "is_entry": pa.bool_(),
        "block": pa.int64(),
        "exits": pa.list_(pa.string()),
    }
)

hypothesis_settings = settings(
    max_examples=300, deadline=None, database=None, derandomize=True
)


@st.composite
def commits(draw) -> list[dict]:
    """Generate the rows of a commit graph in random order. Parents with negative indices are outside the graph."""
    rows = [
        {
            "repo_name": "repo",
            "commit_hash": f"c{i}",
            "parents": [
                f"c{parent}"
                for parent in draw(st.lists(st.integers(-2, i - 1), max_size=3))
            ],
            "label": draw(st.none() | st.integers(0, 9)),
            "weight": 1 << i,
            "is_entry": draw(st.sampled_from([False, False, True])),
            "block": i,
        }
        for i in range(draw(st.integers(1, 24)))
    ]
    return draw(st.permutations(rows))


def build_graph(rows: list[dict]) -> graphs.Graph:
    return {row["commit_hash"]: row["parents"] for row in rows}


def summarize_reachability(rows: list[dict], start: str) -> tuple[int, set[str]]:
    """Return the total weight of the commits reachable from `start`, and their parents outside the graph."""
    graph = build_graph(rows)
    reachable = graphs.history(graph, start)
    weight = sum(row["weight"] for row in rows if row["commit_hash"] in reachable)
    return (
        weight,
        {parent for commit in reachable for parent in graph[commit]} - graph.keys(),
    )


@hypothesis_settings
@given(commits())
def test_label_propagation_assigns_minimum_label_to_each_commit(rows):
    graph = build_graph(rows)
    label_histories = [
        (row["label"], graphs.history(graph, row["commit_hash"]))
        for row in rows
        if row["label"] is not None
    ]
    for row in kernels.spread_labels(pa.Table.from_pylist(rows, SCHEMA)).to_pylist():
        assert row["label"] == min(
            (
                label
                for label, reachable in label_histories
                if row["commit_hash"] in reachable
            ),
            default=None,
        )


@hypothesis_settings
@given(commits())
def test_contraction_preserves_reachability_from_entry_commits(rows):
    contracted = kernels.contract(
        pa.Table.from_pylist(rows, SCHEMA), ["weight"]
    ).to_pylist()
    for entry in (row["commit_hash"] for row in rows if row["is_entry"]):
        assert summarize_reachability(contracted, entry) == summarize_reachability(
            rows, entry
        )


@hypothesis_settings
@given(commits(), st.integers(1, 9), st.integers(1, 9))
def test_split_fills_blocks_and_records_exit_edges(rows, block_size, batch_size):
    batches = pa.Table.from_pylist(rows, SCHEMA).to_batches(batch_size)
    block_rows = pa.Table.from_batches(
        kernels.split_batches_into_blocks(iter(batches), block_size)
    ).to_pylist()
    block_by_commit = {row["commit_hash"]: row["block"] for row in block_rows}
    assert list(block_by_commit.values()) == [
        rows[i // block_size * block_size]["block"] for i in range(len(rows))
    ]
    for row in block_rows:
        assert row["exits"] == [
            parent
            for parent in row["parents"]
            if block_by_commit.get(parent) != row["block"]
        ]


def build_block_with_tip_runs(rows: list[dict]) -> tuple[pa.Table, dict[str, set[int]]]:
    """Return a block with each label encoded as a run of one tip number, and the tips that reach each commit."""
    graph = build_graph(rows)
    tips_by_commit = {commit: set() for commit in graph}
    for row in rows:
        for commit in (
            graphs.history(graph, row["commit_hash"])
            if row["label"] is not None
            else []
        ):
            tips_by_commit[commit].add(row["label"])
    encoded_rows = [
        row
        | {"label": None if row["label"] is None else [row["label"], row["label"] + 1]}
        for row in rows
    ]
    schema = SCHEMA.set(
        SCHEMA.get_field_index("label"), pa.field("label", pa.list_(pa.int64()))
    )
    return pa.Table.from_pylist(encoded_rows, schema), tips_by_commit


def expand_runs(runs: list[int] | None) -> set[int]:
    return {
        number
        for start, end in zip((runs or [])[::2], (runs or [])[1::2])
        for number in range(start, end)
    }


@hypothesis_settings
@given(commits())
def test_runs_encode_tip_reachability_and_weight_deltas_sum_to_totals(rows):
    block, tips_by_commit = build_block_with_tip_runs(rows)
    propagated = kernels.spread_runs(block).to_pylist()
    assert {
        row["commit_hash"]: expand_runs(row["label"]) for row in propagated
    } == tips_by_commit
    deltas = kernels.compute_weight_deltas(block, ["weight"]).to_pylist()
    for tip in range(11):
        expected_total = sum(
            row["weight"] for row in rows if tip in tips_by_commit[row["commit_hash"]]
        )
        assert (
            sum(delta["weight"] for delta in deltas if delta["number"] <= tip)
            == expected_total
        )


@hypothesis_settings
@given(commits())
def test_external_parent_gets_one_message_with_union_of_child_tips(rows):
    block, tips_by_commit = build_block_with_tip_runs(rows)
    messages = [
        row
        for row in kernels.contract_runs(block).to_pylist()
        if row["parents"] is None
    ]
    external_parents = sorted(
        {parent for row in rows for parent in row["parents"]} - tips_by_commit.keys()
    )
    expected = {
        p: set().union(
            *[tips_by_commit[row["commit_hash"]] for row in rows if p in row["parents"]]
        )
        for p in external_parents
    }
    actual = sorted((row["commit_hash"], expand_runs(row["label"])) for row in messages)
    assert actual == [(parent, tips) for parent, tips in expected.items() if tips]
