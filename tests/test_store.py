import random
import shutil
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error

from leadline import cluster
from leadline.cluster import (
    CHECKPOINT_SETTING,
    materialize,
    get_checkpoint_dir,
    temporary_steps,
)
from leadline.schemas import BIGINT, Table
from leadline.sources import store as store_module
from leadline.sources.layout import BUCKET_BYTES_SETTING
from leadline.sources.store import (
    Change,
    ConcurrentWriteError,
    Store,
    count_patches_to_keep,
)
from leadline.sources.tables import read_table
from tests.helpers import make_df, collect_sorted

PAIRS = Table.declare("pairs", key={"k": BIGINT}, optional={"v": BIGINT})
OTHERS = Table.declare("others", key={"k": BIGINT}, optional={"v": BIGINT})


def test_compaction_skips_large_patch_and_newer_changes_take_precedence(
    spark, store, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_PATCHES", 3)
    monkeypatch.setattr(store_module, "MAX_PATCH_SHARE", 1000)
    large_df = spark.range(5000, numPartitions=1).selectExpr(
        "id AS k", "xxhash64(id) AS v"
    )
    for df in (large_df.where("k = 0"), large_df):
        store.commit([Change("upsert", PAIRS, df)])
    (large_patch,), expected = store.folders(PAIRS).patches, dict(
        collect_sorted(large_df)
    )
    for upserted_key, deleted_key in [(1, 2), (3, 0), (2, 1), (4, 5)]:
        store.commit(
            [
                Change(
                    "upsert",
                    PAIRS,
                    make_df(spark, PAIRS, [(upserted_key, -1)]),
                    make_df(spark, "k long", [(deleted_key,)]),
                )
            ]
        )
        expected[upserted_key] = -1
        del expected[deleted_key]
    assert (
        store.folders(PAIRS).patches[0] == large_patch
        and len(store.folders(PAIRS).patches) <= 3
    )
    assert collect_sorted(store.read(PAIRS)) == sorted(expected.items())


def test_compaction_write_amplification_stays_low_over_many_upserts():
    patch_sizes, rows_written = [], 0
    for _ in range(10_000):
        num_retained = (
            count_patches_to_keep(patch_sizes)
            if len(patch_sizes) >= store_module.MAX_PATCHES
            else len(patch_sizes)
        )
        patch_sizes[num_retained:] = [sum(patch_sizes[num_retained:]) + 1]
        rows_written += patch_sizes[-1]
    assert rows_written < 10 * 10_000


def test_small_append_compaction_skips_first_and_large_folders(
    spark, store, monkeypatch, configure
):
    monkeypatch.setattr(store_module, "MAX_SMALL_APPENDS", 3)
    configure(BUCKET_BYTES_SETTING, 40_000)
    batches = [
        range(1),
        range(1, 5000),
        *[range(key, key + 1) for key in range(5000, 5005)],
        range(0),
        range(1),
    ]
    base_folders = []
    for keys in batches:
        reopened = Store(spark, store.location)
        df = spark.range(keys.start, keys.stop, numPartitions=1)
        reopened.commit(
            [Change("append", PAIRS, df.selectExpr("id AS k", "xxhash64(id) AS v"))]
        )
        base_folders.append(reopened.folders(PAIRS).base)
    assert (
        max(map(len, base_folders)) == 2 + 3 and base_folders[-1][:2] == base_folders[1]
    )
    assert collect_sorted(reopened.read(PAIRS), "k") == sorted(
        (key,) for keys in batches for key in keys
    )


def test_patches_are_compacted_into_base_before_exceeding_its_size(spark, store):
    def make_pairs(num_rows: int, seed: int):
        return spark.range(num_rows, numPartitions=1).selectExpr(
            "id AS k", f"xxhash64(id, {seed}) AS v"
        )

    patch_counts = []
    for seed, num_rows in enumerate([20_000, 10, 10, 15_000]):
        store.commit([Change("upsert", PAIRS, make_pairs(num_rows, seed))])
        patch_counts.append(len(store.folders(PAIRS).patches))
    assert patch_counts == [0, 1, 2, 0]
    assert (
        collect_sorted(store.read(PAIRS))
        == collect_sorted(make_pairs(15_000, 3))
        + collect_sorted(make_pairs(20_000, 0))[15_000:]
    )


def test_failed_commit_leaves_all_tables_unchanged(spark, store):
    df = make_df(spark, PAIRS, [(1, 1)])
    store.commit([Change("append", PAIRS, df)])
    failing_df = spark.range(1).select(
        col("id").alias("k"), raise_error("disk full").alias("v")
    )
    with pytest.raises(PySparkException, match="disk full"):
        store.commit(
            [Change("append", OTHERS, df), Change("upsert", PAIRS, failing_df)]
        )
    reopened = Store(spark, store.location)
    assert (
        collect_sorted(reopened.read(PAIRS)) == [(1, 1)]
        and reopened.read(OTHERS).isEmpty()
    )


def test_multipart_commit_is_atomic_and_cleans_up_on_failure(spark, store):
    df = make_df(spark, PAIRS, [(1, 1)])
    pairs_changes, others_changes = (
        [Change("append", table, df)] for table in (PAIRS, OTHERS)
    )
    with pytest.raises(ZeroDivisionError):
        store.commit_in_parts([pairs_changes, (1 / 0 for _ in others_changes)])
    with pytest.raises(ValueError, match="same table"):
        store.commit_in_parts([pairs_changes, pairs_changes])
    assert store.version == 0 and store.unused_folders(PAIRS) == []
    store.commit_in_parts([pairs_changes, [], others_changes])
    assert store.version == 1 and collect_sorted(store.read(PAIRS)) == collect_sorted(
        store.read(OTHERS)
    ) == [(1, 1)]


def test_second_concurrent_writer_is_rejected(spark, store):
    second_writer = Store(spark, store.location)
    store.commit([Change("append", PAIRS, make_df(spark, PAIRS, [(1, 1)]))])
    with pytest.raises(ConcurrentWriteError):
        second_writer.commit([Change("append", PAIRS, make_df(spark, PAIRS, [(2, 2)]))])
    assert collect_sorted(read_table(spark, store.location, PAIRS)) == [(1, 1)]


def test_writes_to_clone_do_not_affect_source(spark, store, tmp_path):
    make_df(spark, PAIRS, [(1, 1), (2, 1)]).write.parquet(
        f"{store.location}/pairs.parquet"
    )
    store.commit([store.merging(PAIRS, make_df(spark, PAIRS, [(2, 2)]))])
    clone = Store(spark, str(tmp_path / "copy"))
    clone.adopt(store, PAIRS)
    clone.commit([clone.merging(PAIRS, make_df(spark, PAIRS, [(2, 3)]))])
    assert collect_sorted(clone.read(PAIRS)) == [(1, 1), (2, 3)]
    assert collect_sorted(read_table(spark, store.location, PAIRS)) == [(1, 1), (2, 2)]


def test_store_can_be_moved(spark, store, tmp_path):
    store.commit([Change("append", PAIRS, make_df(spark, PAIRS, [(1, 1)]))])
    new_location = shutil.move(tmp_path / "a store", tmp_path / "elsewhere")
    assert collect_sorted(read_table(spark, str(new_location), PAIRS)) == [(1, 1)]


def test_invalid_locations_fail_fast(spark, tmp_path):
    (tmp_path / "file").write_text("")
    with pytest.raises(OSError, match="Cannot create"):
        Store(spark, str(tmp_path / "file")).check_reachable()
    with pytest.raises(FileNotFoundError, match="pairs"):
        read_table(spark, str(tmp_path), PAIRS)


def test_temporary_steps_remove_only_their_own_checkpoints(spark):
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_SETTING))
    existing_df = materialize(spark.range(3))
    paths_before = set(checkpoint_dir.iterdir())
    with temporary_steps(spark):
        assert materialize(spark.range(5)).count() == 5
        assert set(checkpoint_dir.iterdir()) > paths_before
    assert set(checkpoint_dir.iterdir()) == paths_before and existing_df.count() == 3


def test_checkpoint_dir_falls_back_to_spark_warehouse_dir(spark, monkeypatch):
    monkeypatch.setattr(cluster, "CHECKPOINT_SETTING", "spark.leadline.neverSet")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    assert get_checkpoint_dir(spark).startswith(
        spark.conf.get("spark.sql.warehouse.dir")
    )
    assert materialize(spark.range(3)).count() == 3
