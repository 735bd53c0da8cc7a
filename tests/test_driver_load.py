"""Check that traversals of a partitioned commit graph use no broadcasts, so none accumulate across iterations."""

import pytest

from leadline.cli import QUERIES
from leadline.operators.graph import blocks
from leadline.operators.graph.blocks import BLOCK_ROWS_SETTING, Graph
from tests import graphs
from tests.helpers import parse_ts, capture_spark_events, make_df, collect_sorted
from tests.odd_tables import write_tables
from tests.sql_check import assert_same_result
from tests.test_plans import STATEMENTS

TRAVERSAL_QUERIES = [
    "commit_range",
    "unreachable_commits",
    "history_to_lead_time",
    "release_attribution",
    "mainline_integration",
    "commit_parent_edges",
    "branch_attribution",
    "commit_ancestors",
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    rows_by_table = {"commit_log": [], "refs": []}
    for repo, num_commits in [("long", 300), ("short", 30)]:
        tips = {
            "refs/heads/main": f"c{num_commits - 5}",
            "refs/tags/app@1": f"c{num_commits // 2}",
        }
        rows_by_table["commit_log"] += [
            (repo, commit, parse_ts("2024-01-01"), parents)
            for commit, parents in graphs.make_chain(num_commits).items()
        ]
        rows_by_table["refs"] += [
            (repo, ref_name, tip, tip) for ref_name, tip in tips.items()
        ]
    return str(write_tables(tmp_path_factory.mktemp("cut"), rows_by_table))


@pytest.mark.parametrize("name", TRAVERSAL_QUERIES)
def test_partitioned_graph_traversal_uses_no_broadcasts(
    spark, configure, folder, tmp_path, name
):
    configure(BLOCK_ROWS_SETTING, 200)

    def run_and_check_query() -> None:
        assert_same_result(QUERIES[name](spark, folder), STATEMENTS[name], folder)

    plans = [
        event.get("physicalPlanDescription", "")
        for event in capture_spark_events(spark, run_and_check_query, tmp_path / "log")
    ]
    assert any(plans) and not sum("BroadcastExchange" in plan for plan in plans)


@pytest.mark.parametrize("most_listed", [2, 3])
def test_splits_repositories_by_size_regardless_of_name_list_limit(
    spark, configure, monkeypatch, most_listed
):
    configure(BLOCK_ROWS_SETTING, 10)
    monkeypatch.setattr(blocks, "MAX_LISTED_NAMES", most_listed)
    repo_sizes = {None: 2, "Large": 6, "it's": 7, "large": 8, "small": 5}
    rows = [(name,) for name, size in repo_sizes.items() for _ in range(size)]
    graph = Graph.by_size(make_df(spark, "repo_name string", rows))
    assert collect_sorted(graph.large.groupBy("repo_name").count()) == [
        ("Large", 6),
        ("it's", 7),
        ("large", 8),
    ]
    assert collect_sorted(graph.packed.groupBy("repo_name").count()) == [
        (None, 2),
        ("small", 5),
    ]
