"""Tests for the shuffle and write volume of a load."""

import random

import pytest

from leadline.cluster import estimate_size_bytes, materialize
from leadline.operators.joins import prefilter_by_keys, with_keys, without_keys
from leadline.schemas import COMMIT_KEY, COMMIT_LOG, REFS, TEXT, Table
from leadline.sources import layout
from leadline.sources.store import Change
from tests.helpers import capture_spark_events, make_df, collect_sorted, sum_task_metric

HASHES = Table.declare("hashes", key={"repo_name": TEXT, "commit_hash": TEXT})


@pytest.fixture(scope="module")
def hashes(spark):
    return materialize(
        spark.range(20_000).selectExpr(
            "concat('r', id % 50) repo_name", "sha(string(id)) commit_hash"
        )
    )


def count_rows_shuffled(spark, action, event_log_dir) -> int:
    return sum_task_metric(
        capture_spark_events(spark, action, event_log_dir),
        "Shuffle Write Metrics",
        "Shuffle Records Written",
    )


def test_materialized_hashes_compress_to_just_over_half_their_length(hashes):
    assert estimate_size_bytes(hashes) < 20_000 * 25


@pytest.mark.parametrize(
    ("join", "how"), [(with_keys, "left_semi"), (without_keys, "left_anti")]
)
def test_join_avoids_full_shuffle_when_keys_exceed_broadcast_threshold(
    spark, hashes, configure, tmp_path, join, how
):
    configure("spark.sql.autoBroadcastJoinThreshold", 100)
    df = materialize(
        hashes.union(
            make_df(
                spark, HASHES, [("r1", None), (None, "0"), ("r1", "0"), ("r1", "0")]
            )
        )
    )
    keys_df = materialize(df.where("commit_hash IS NULL OR commit_hash < '1'"))
    assert collect_sorted(join(df, keys_df, COMMIT_KEY)) == collect_sorted(
        df.join(keys_df, COMMIT_KEY, how)
    )
    assert (
        count_rows_shuffled(
            spark, join(df, keys_df, COMMIT_KEY).collect, tmp_path / "events"
        )
        < 8000
    )
    assert prefilter_by_keys(df, keys_df, COMMIT_KEY).count() < 2500


def test_large_change_of_known_size_is_written_once(
    spark, hashes, store, configure, tmp_path
):
    configure(layout.BUCKET_BYTES_SETTING, 300_000)
    change = Change("append", HASHES, hashes).sized_like(hashes)
    events = capture_spark_events(
        spark, lambda: store.commit([change]), tmp_path / "events"
    )
    assert sum_task_metric(events, "Output Metrics", "Records Written") == 20_000
    assert layout.BY_REPO in store.folders(HASHES).base[0] and collect_sorted(
        store.read(HASHES)
    ) == collect_sorted(hashes)
    assert change.sized_like(hashes.join(hashes, COMMIT_KEY)).size == 0
