"""Tests for per-task label size when the tips of many long-lived branches are propagated along the trunk."""

import random
import threading
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import size

from leadline.cli import QUERIES
from leadline.operators.graph import kernels, labels
from leadline.operators.graph.blocks import BLOCK_ROWS_SETTING, per_block
from tests import graphs
from tests.odd_tables import write_tables
from tests.sql_check import assert_same_result
from tests.test_plans import STATEMENTS

BLOCK_ROWS = 250
MAX_RUNS = 6

TIP_QUERIES = [
    "branch_ahead_behind",
    "branch_merge_base",
    "branch_rewrites",
]


def make_long_lived_branches() -> dict[str, list[tuple]]:
    """Build input rows for long-lived branches. Some have their own root commit, and half of those merge the trunk."""
    rng, repo = random.Random(3), "busy"
    graph = graphs.make_trunk_with_branches(rng, 250)
    for n in range(6):
        graph |= {
            f"root{n}": [],
            f"unrelated{n}": [f"root{n}", *[f"t{40 * n}"] * (n % 2)],
        }
    branch_tips = {
        f"refs/heads/{commit}": commit for commit in graph if commit.startswith("u")
    }
    previous_tips = {name: graph[tip][0] for name, tip in branch_tips.items()}
    return {
        "commit_log": [
            (repo, commit, graphs.random_commit_time(rng, n, 0.02), graph[commit])
            for n, commit in enumerate(graph)
        ],
        "refs": [
            (repo, name, tip, tip)
            for name, tip in (branch_tips | {"refs/heads/main": "t230"}).items()
        ],
        "ref_scans": [
            (repo, graphs.random_commit_time(rng, 0, 0), name, tip, tip)
            for name, tip in previous_tips.items()
        ],
    }


@pytest.fixture(scope="module")
def longest_labels(spark, tmp_path_factory):
    data_dir = str(
        write_tables(tmp_path_factory.mktemp("busy"), make_long_lived_branches())
    )
    session = spark.newSession()
    thread_state = threading.local()
    session.conf.set(BLOCK_ROWS_SETTING, BLOCK_ROWS)

    def per_block_spy(blocks, kernel):
        if kernel is kernels.contract_runs:
            max_label_size = (
                per_block(blocks, kernels.spread_runs)
                .agg(F.max(size("label")))
                .first()[0]
            )
            thread_state.runs.append((max_label_size or 0) // 2)
        return per_block(blocks, kernel)

    def check_query_and_get_max_runs(name: str) -> int:
        thread_state.runs = []
        assert_same_result(QUERIES[name](session, data_dir), STATEMENTS[name], data_dir)
        return max(thread_state.runs)

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(
        len(TIP_QUERIES)
    ) as pool:
        patch.setattr(labels, "per_block", per_block_spy)
        yield {
            name: pool.submit(check_query_and_get_max_runs, name)
            for name in TIP_QUERIES
        }


@pytest.mark.parametrize("name", TIP_QUERIES)
def test_label_size_is_bounded_before_cross_block_propagation(longest_labels, name):
    assert longest_labels[name].result() <= MAX_RUNS
