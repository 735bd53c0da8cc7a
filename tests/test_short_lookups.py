"""Tests that graph traversals inline small lookup tables as literals, so no job is needed to broadcast them."""

import random

import pytest

from leadline.cli import QUERIES
from leadline.operators import joins
from leadline.operators.graph.blocks import BLOCK_ROWS_SETTING, Graph
from leadline.operators.graph.labels import lowest_labels
from leadline.operators.graph.trunks import Trunk
from leadline.schemas import COMMIT_LOG
from tests import graphs
from tests.helpers import parse_ts, capture_spark_events, make_df, collect_sorted
from tests.odd_tables import write_tables
from tests.sql_check import assert_same_result
from tests.test_plans import STATEMENTS

TRAVERSAL_QUERIES = [
    "unreachable_commits",
    "history_to_lead_time",
    "mainline_integration",
    "commit_parent_edges",
    "release_attribution",
    "branch_attribution",
    "commit_ancestors",
]


def capture_physical_plans(spark, action, tmp_dir) -> str:
    return "".join(
        event.get("physicalPlanDescription", "")
        for event in capture_spark_events(spark, action, tmp_dir / "log")
    )


def check_query_and_capture_plans(
    spark, query: str, chain_lengths: dict[str, int], tmp_dir
) -> str:
    """Check a query against its reference SQL on linear commit histories and return the executed physical plans."""
    table_rows = {"commit_log": [], "refs": []}
    for repo, length in chain_lengths.items():
        tips = {"refs/heads/main": f"c{length - 2}", "refs/tags/app@1": "c0"}
        table_rows["commit_log"] += [
            (repo, commit, parse_ts("2024-01-01"), parents)
            for commit, parents in graphs.make_chain(length).items()
        ]
        table_rows["refs"] += [(repo, name, tip, tip) for name, tip in tips.items()]
    data_dir = str(write_tables(tmp_dir, table_rows))
    return capture_physical_plans(
        spark,
        lambda: assert_same_result(
            QUERIES[query](spark, data_dir), STATEMENTS[query], data_dir
        ),
        tmp_dir,
    )


@pytest.mark.parametrize("size", [0, 3, 6])
def test_lookup_matches_left_join_with_or_without_inlining(spark, monkeypatch, size):
    monkeypatch.setattr(joins, "MAX_LISTED_KEYS", 3)
    entries = [
        ('it\'s "é"\\', 1 << 40),
        (None, 2),
        ("", 3),
        ("A", 4),
        ("b", 5),
        ("c", None),
    ]
    lookup_df = make_df(spark, "key string, found long", entries[:size])
    df = make_df(
        spark, "id long, key string", list(enumerate(2 * ["a", *dict(entries)]))
    )
    expected = collect_sorted(df.join(lookup_df, "key", "left"), "id", "key", "found")
    assert (
        collect_sorted(joins.with_lookup_value(df, lookup_df, "key", "found"))
        == expected
    )


@pytest.mark.parametrize("query", TRAVERSAL_QUERIES)
def test_repos_in_oversized_blocks_are_reassigned_without_broadcast(
    spark, configure, tmp_path, query
):
    configure(BLOCK_ROWS_SETTING, 10)
    chain_lengths = {
        f"r{n}": 3 for n in range(10 * spark.sparkContext.defaultParallelism)
    }
    plans = check_query_and_capture_plans(spark, query, chain_lengths, tmp_path)
    assert plans.count("_further") and not plans.count("BroadcastExchange")


def test_finds_trunk_of_each_repo_without_broadcast(spark, configure, tmp_path):
    configure(BLOCK_ROWS_SETTING, 60)
    rng = random.Random(2)
    chain_lengths = {"long": 90, "short": 50}
    trunks = []
    dags = {
        repo: graphs.make_chain(n) | {f"side{k}": [f"c{k}"] for k in range(20)}
        for repo, n in chain_lengths.items()
    }
    commit_rows = [
        (repo, c, graphs.random_commit_time(rng, n, 0), dags[repo][c])
        for repo in dags
        for n, c in enumerate(dags[repo])
    ]
    graph = Graph.of(make_df(spark, COMMIT_LOG, commit_rows))
    plans = capture_physical_plans(
        spark, lambda: trunks.append(Trunk.of(graph, lowest_labels)), tmp_path
    )
    assert plans and not plans.count("BroadcastExchange")
    expected = sorted(
        (repo, commit)
        for repo, n in chain_lengths.items()
        for commit in graphs.make_chain(n)
    )
    assert collect_sorted(trunks[0].line.large, "repo_name", "commit_hash") == expected


def test_long_mainline_is_salted_without_broadcast(spark, configure, tmp_path):
    configure(BLOCK_ROWS_SETTING, 200)
    configure(joins.HOT_KEY_ROWS_SETTING, 10)
    plans = check_query_and_capture_plans(
        spark, "mainline_integration", {"long": 300, "short": 30}, tmp_path
    )
    assert plans.count("_salt#") and not plans.count("BroadcastExchange")
