"""Tests for the cost of incrementally refreshing report totals."""

from pyspark.sql.functions import col

from leadline.schemas import BRANCHES, COMMITS
from leadline.sources.store import Change, Store
from leadline.warehouse.totals import fresh_totals, refresh_totals
from tests.helpers import (
    parse_ts,
    capture_spark_events,
    make_df,
    collect_sorted,
    sum_task_metric,
)


def test_refresh_aggregates_new_patch_without_materializing_its_rows(
    spark, store, tmp_path
):
    commits_df = make_df(
        spark,
        COMMITS,
        [("r", f"c{n}", parse_ts("2024-01-01"), None) for n in range(2000)],
    )
    branches_df = make_df(
        spark,
        BRANCHES,
        [("r", 1, "refs/heads/main", "c0"), ("r", 1, "refs/heads/next", "c9")],
    )
    store.commit(
        [
            Change("append", COMMITS, commits_df.where("commit_hash = 'c0'")),
            Change("append", BRANCHES, branches_df),
        ]
    )
    totals_store = Store(spark, str(tmp_path / "totals"))
    refresh_totals(store, totals_store)
    store.commit(
        [
            Change(
                "upsert",
                COMMITS,
                commits_df.withColumn("release_timestamp", col("commit_timestamp")),
            )
        ]
    )
    events = capture_spark_events(
        spark, lambda: refresh_totals(store, totals_store), tmp_path / "events"
    )
    assert sum_task_metric(events, "Output Metrics", "Records Written") < 100
    assert all(
        collect_sorted(totals_store.read(table)) == collect_sorted(df)
        for table, df in fresh_totals(store).items()
    )
