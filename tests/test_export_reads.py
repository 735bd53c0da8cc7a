"""Check the row counts an export logs and how often it scans its refs. All repositories and refs are synthetic."""

from leadline.cluster import materialize
from leadline.schemas import COMMIT_LOG, REFS
from leadline.warehouse.export import ExportOptions, export_history
from leadline.warehouse.run_log import EXPORT_STEPS
from tests import demo
from tests.helpers import parse_ts, make_df, collect_sorted, count_rows_read

NUM_PULL_REFS = 20_000


def test_logged_export_counts_edge_case_rows_without_rescanning_refs(
    spark, store, tmp_path
):
    edge_case_refs = [
        ("demo", "refs/heads/no-commit", "tree", None),
        ("demo", "refs/tags/app@9", "Z", "Z"),
        ("demo", None, "A", "A"),
        ("x" * 101, "refs/heads/main", "A", "A"),
    ]
    pull_refs_df = spark.range(NUM_PULL_REFS).selectExpr(
        "'demo'", "concat('refs/pull/', id)", "'K'", "'K'"
    )
    refs_df = materialize(
        make_df(spark, REFS, 2 * (demo.ref_rows() + edge_case_refs)).union(pull_refs_df)
    )
    commit_log_df = make_df(
        spark, COMMIT_LOG, 2 * demo.commit_rows() + demo.commit_rows(repo="unlisted")
    )

    def run_export() -> None:
        export_history(
            store,
            refs_df,
            commit_log_df,
            parse_ts("2024-06-01"),
            ExportOptions(keep_log=True),
        )

    rows_read = count_rows_read(spark, run_export, tmp_path / "events")
    assert collect_sorted(
        store.read(EXPORT_STEPS), "step", "rows_seen", "rows_rejected", "rows_added"
    ) == [
        ("branches", 5, 2, 3),
        ("commits", 10, 0, 10),
        ("releases", 5, 1, 4),
        ("repos", 2, 1, 1),
        ("snapshots", 2, 1, 1),
    ]
    assert rows_read < 8 * NUM_PULL_REFS
