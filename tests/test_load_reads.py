"""Tests for how often a commit load scans its refs and traversal output. All test data is synthetic."""

from leadline.cluster import materialize
from leadline.schemas import COMMIT_LOG, REFS, REJECTS
from leadline.warehouse.incremental import REPO_LOADS, load_commits
from tests import demo
from tests.helpers import parse_ts, make_df, collect_sorted, count_rows_read

NUM_ROWS = 10_000


def test_load_computes_rejects_and_counts_in_single_pass(spark, store, tmp_path):
    column_exprs = (
        "'chain'",
        "string(id)",
        "timestamp_ntz'2024-01-01'",
        "array(string(id - 1))",
    )
    linear_history = (
        spark.range(NUM_ROWS).selectExpr(*column_exprs).toDF(*COMMIT_LOG.columns)
    )
    edge_case_rows = [
        ("odd", "ancient", parse_ts("1800-01-01"), []),
        ("odd", "undated", None, ["ancient"]),
        ("odd", "tip", parse_ts("2024-01-01"), ["undated"]),
        ("odd", "unreached", None, []),
        ("unlisted", "parentless", parse_ts("2024-01-01"), None),
    ]
    commit_log = materialize(
        linear_history.union(make_df(spark, COMMIT_LOG, 2 * edge_case_rows))
    )
    ref_rows = demo.ref_rows(
        {"refs/heads/main": str(NUM_ROWS - 1)}, "chain"
    ) + demo.ref_rows({"refs/heads/main": "tip"}, "odd")
    rows_read = count_rows_read(
        spark,
        lambda: load_commits(store, make_df(spark, REFS, ref_rows), commit_log),
        tmp_path / "events",
    )
    assert collect_sorted(store.read(REJECTS), "item_name", "reason") == [
        ("ancient", "time_out_of_range"),
        ("undated", "undated"),
    ]
    counts = collect_sorted(
        store.read(REPO_LOADS), "repo_name", "reached_commits", "rejected_commits"
    )
    assert counts == [("chain", NUM_ROWS, 0), ("odd", 3, 2), ("unlisted", 0, 0)]
    assert rows_read < 10.5 * NUM_ROWS


def test_incremental_load_reads_refs_of_unchanged_repos_at_most_twice(
    spark, store, tmp_path
):
    unchanged_refs = spark.range(NUM_ROWS).selectExpr(
        "'idle'", "concat('refs/heads/', id)", "'A'", "'A'"
    )
    refs, commit_log = demo.history(spark)
    load_commits(store, materialize(refs.union(unchanged_refs)), commit_log)
    updated_refs = materialize(
        demo.history(spark, demo.TIPS | {"refs/tags/app@1.3": "J"})[0].union(
            unchanged_refs
        )
    )
    rows_read = count_rows_read(
        spark,
        lambda: load_commits(store, updated_refs, commit_log),
        tmp_path / "events",
    )
    assert collect_sorted(store.read(REPO_LOADS), "repo_name", "reached_commits") == [
        ("demo", 10),
        ("idle", 0),
    ]
    assert rows_read < 2.5 * NUM_ROWS
