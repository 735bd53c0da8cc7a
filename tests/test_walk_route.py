"""Tests for traversal strategy selection on commit graphs with many entry points."""

import random

from pyspark.sql.functions import lit

from leadline.history.walks import build_commit_graph
from leadline.operators.graph.blocks import BLOCK_ROWS_SETTING
from leadline.operators.graph.labels import lowest_labels
from leadline.operators.graph.trunks import Trunk
from leadline.schemas import COMMIT_KEY, COMMIT_LOG
from tests import graphs
from tests.helpers import make_df, collect_sorted


def test_wide_graph_skips_trunk_split_when_contraction_is_effective(
    spark, configure, monkeypatch
):
    configure(BLOCK_ROWS_SETTING, 200)
    monkeypatch.setattr(Trunk, "of", None)
    rng = random.Random(1)
    dag = graphs.make_chain(800) | {f"late{n}": [f"c{n}"] for n in range(0, 600, 4)}
    commit_log_df = make_df(
        spark,
        COMMIT_LOG,
        [
            ("r", commit, graphs.random_commit_time(rng, n, 0), dag[commit])
            for n, commit in enumerate(dag)
        ],
    )
    graph = build_commit_graph(
        commit_log_df,
        commit_log_df.where("commit_hash = 'late500'").select(
            *COMMIT_KEY, lit(True).alias("label")
        ),
    )
    assert graph.is_wide
    reachable_commits = collect_sorted(
        lowest_labels(graph).rows().where("label"), "commit_hash"
    )
    assert {commit for (commit,) in reachable_commits} == graphs.history(dag, "late500")
