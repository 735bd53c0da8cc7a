"""Tests every history traversal query against reference SQL, using blocks small enough to split a repository."""

import random
from concurrent.futures import ThreadPoolExecutor

import pytest

from leadline.cli import QUERIES
from leadline.operators.graph.blocks import BLOCK_ROWS_SETTING
from tests import graphs
from tests.odd_tables import write_tables
from tests.sql_check import assert_same_result
from tests.test_plans import STATEMENTS

BLOCK_ROWS = 300

TRAVERSAL_QUERIES = """
    attribution_refresh branch_ahead_behind branch_attribution branch_merge_base commit_ancestors commit_load
    commit_parent_edges commit_range commits_per_root full_export history_to_lead_time mainline_integration
    package_attribution release_attribution release_history_size release_lineage stored_release_audit
    unreachable_commits branch_rewrites
""".split()


def make_large_and_small_history() -> dict[str, list[tuple]]:
    rng = random.Random(8)
    tables = {
        name: []
        for name in (
            "commit_log",
            "refs",
            "ref_scans",
            "commits",
            "commits_parent_child",
            "releases",
        )
    }
    for repo, num_commits in [("large", 3 * BLOCK_ROWS), ("small", 30)]:
        graph = graphs.make_random_history(rng, num_commits, 4, merge_share=0.5)
        commit_times = {
            commit: graphs.random_commit_time(rng, position, 0.02)
            for position, commit in enumerate(graph)
        }
        ref_names = [
            f"refs/{prefix}{i}"
            for prefix in ("tags/a@", "tags/b@", "heads/b", "pull/")
            for i in range(5)
        ]
        tips = dict(zip(ref_names, rng.choices(list(graph), k=len(ref_names)))) | {
            "refs/heads/main": list(graph)[-9]
        }
        tables["commit_log"] += [
            (repo, commit, commit_times[commit], parents)
            for commit, parents in graph.items()
        ]
        tables["refs"] += [(repo, name, tip, tip) for name, tip in tips.items()]
        tables["ref_scans"] += [
            (repo, graphs.random_commit_time(rng, 0, 0), name, "c20", "c20")
            for name in ref_names[:2] + ref_names[10:]
        ]
        tables["commits"] += [
            (repo, commit, author_ts, None)
            for commit, author_ts in commit_times.items()
            if author_ts
        ]
        tables["commits_parent_child"] += [
            (repo, commit, parent) for commit in graph for parent in set(graph[commit])
        ]
        release_tips = {
            name: tip for name, tip in tips.items() if "@" in name and commit_times[tip]
        }
        tables["releases"] += [
            (repo, name, commit_times[tip], tip, tip)
            for name, tip in release_tips.items()
        ]
    return tables


@pytest.fixture(scope="module")
def walks(spark, tmp_path_factory):
    tables_dir = str(
        write_tables(tmp_path_factory.mktemp("large"), make_large_and_small_history())
    )
    session = spark.newSession()
    session.conf.set(BLOCK_ROWS_SETTING, BLOCK_ROWS)

    def assert_matches_sql(name: str) -> None:
        assert_same_result(
            QUERIES[name](session, tables_dir), STATEMENTS[name], tables_dir
        )

    with ThreadPoolExecutor(6) as pool:
        yield {
            name: pool.submit(assert_matches_sql, name) for name in TRAVERSAL_QUERIES
        }


@pytest.mark.parametrize("name", TRAVERSAL_QUERIES)
def test_multi_block_traversal_matches_reference_sql(walks, name):
    walks[name].result()
