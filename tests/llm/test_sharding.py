import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from leadline.llm import queries
from leadline.llm.sharding import (
    IMBALANCE_TOLERANCE,
    SlotMap,
    SlotMapStore,
    assign_shards,
    find_mismatched_slots,
    read_shard,
    read_shards,
    write_shards,
)
from tests.helpers import sort_rows, collect_sorted
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    enumerate_texts,
    generate_text,
)


def get_shard_sizes(rows) -> list[int]:
    totals = Counter()
    for row in rows:
        totals[row.shard] += row.size
    return [totals[shard] for shard in range(max(totals) + 1)]


def assert_contiguous_positions(shard_positions: list[tuple[int, int]]) -> None:
    row_counts = Counter(shard for shard, _ in shard_positions)
    assert sorted(shard_positions) == [
        (shard, position)
        for shard in sorted(row_counts)
        for position in range(row_counts[shard])
    ]


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(
            st.lists(st.integers(0, 10**15), min_size=24, max_size=24),
            st.integers(1, 9),
        ),
        max_size=4,
    )
)
def test_rebalancing_keeps_shard_skew_within_one_slot_or_tolerance(rebalance_steps):
    slot_map = SlotMap.unassigned(24)
    for slot_sizes, num_shards in rebalance_steps:
        slot_map = slot_map.rebalanced(np.array(slot_sizes), num_shards)
        loads = np.bincount(slot_map.owners, slot_sizes, num_shards)
        assert (
            len(loads) == num_shards
            and np.ptp(loads)
            <= max(*slot_sizes, IMBALANCE_TOLERANCE * loads.mean()) * 1.000001 + 2
        )


def test_adding_or_removing_a_shard_moves_minimal_data():
    slot_sizes = np.random.default_rng(1).integers(500, 1500, 4096)
    initial_map = SlotMap.unassigned().rebalanced(slot_sizes, 8)
    resized_map = initial_map.rebalanced(slot_sizes, 9)
    assert (initial_map.version, resized_map.version) == (
        1,
        2,
    ) and resized_map.rebalanced(slot_sizes, 9) is resized_map
    assert slot_sizes[resized_map.moved_since(initial_map)].sum() == pytest.approx(
        slot_sizes.sum() / 9, rel=0.01
    )
    assert {
        resized_map.owners[slot]
        for slot in resized_map.rebalanced(slot_sizes, 8, tolerance=0.01).moved_since(
            resized_map
        )
    } == {8}


@pytest.mark.usefixtures("as_at_scale")
def test_assign_shards_handles_edge_cases_and_many_duplicates(
    spark, tmp_path, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    rows = enumerate_texts(
        [
            *EDGE_CASE_TEXTS,
            *[generate_text(seed, 30) for seed in range(400)],
            *[generate_text(0, 30)] * 300,
        ]
    )
    rows += [(None, "no id"), (None, None), *[rows[9]] * 3]
    actual = assign_shards(
        make_documents_df(spark, rows), SlotMapStore(spark, str(tmp_path)), 4
    ).collect()
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    assert sort_rows(
        (row.doc_id, row.size, row.text_crc32) for row in actual
    ) == sort_rows(
        (doc_id, len(data) + 1, zlib.crc32(data)) for doc_id, data in encoded
    )
    assert_contiguous_positions([(row.shard, row.position) for row in actual])
    assert max(get_shard_sizes(actual)) < 1.01 * min(get_shard_sizes(actual))


def test_map_versions_are_persisted_and_only_reassigned_slots_are_rewritten(
    spark, tmp_path
):
    rows = enumerate_texts([generate_text(seed, 20) for seed in range(300)])
    docs_df = make_documents_df(spark, rows)
    skewed_df = make_documents_df(spark, [*rows, (1000, "long " * 200_000)])
    assignments = [
        dict(
            collect_sorted(
                assign_shards(
                    corpus_df, SlotMapStore(spark, str(tmp_path / "maps"), num_slots), 3
                ),
                "doc_id",
                "shard",
            )
        )
        for corpus_df, num_slots in [(docs_df, 64), (docs_df, 128), (skewed_df, 128)]
    ]
    map_store = SlotMapStore(spark, str(tmp_path / "maps"))
    assert assignments[0] == assignments[1] and (
        map_store.latest().version,
        len(map_store.latest().owners),
    ) == (2, 64)

    write_shards(docs_df, map_store.read(1), str(tmp_path / "all"))
    written_df = spark.read.parquet(str(tmp_path / "all"))
    assert collect_sorted(written_df, "record.*") == collect_sorted(docs_df)
    assert dict(collect_sorted(written_df, "record.doc_id", "shard")) == assignments[0]
    write_shards(
        docs_df, map_store.latest(), str(tmp_path / "moved"), since=map_store.read(1)
    )
    reassigned = dict(
        collect_sorted(
            spark.read.parquet(str(tmp_path / "moved")), "record.doc_id", "shard"
        )
    )
    assert reassigned == {
        doc_id: assignments[2][doc_id]
        for doc_id, shard in assignments[0].items()
        if assignments[2][doc_id] != shard
    }


def test_read_shards_merges_incremental_writes_after_adding_and_removing_a_shard(
    spark, tmp_path, capsys
):
    rows = enumerate_texts(
        [*EDGE_CASE_TEXTS, *[generate_text(seed, 20) for seed in range(200)]]
    )
    docs_df = make_documents_df(spark, [*rows, rows[9], (None, "no id")])
    map_store = SlotMapStore(spark, str(tmp_path / "maps"), 64)
    versions = []
    for i, num_shards in enumerate([3, 4, 3, 3]):
        assigned_df = assign_shards(docs_df, map_store, num_shards)
        folder = str(tmp_path / f"edition-{i}")
        write_shards(
            docs_df,
            map_store.latest(),
            folder,
            since=versions[-1][0] if versions else None,
        )
        versions.append((map_store.latest(), folder))
        stored_df = read_shards(spark, docs_df.schema, versions)
        assert collect_sorted(stored_df, "record.doc_id", "shard") == collect_sorted(
            assigned_df, "doc_id", "shard"
        )
    assert (
        collect_sorted(stored_df, "record.*") == collect_sorted(docs_df)
        and find_mismatched_slots(assigned_df, stored_df).isEmpty()
    )
    stored_df.where("shard = 1").explain()
    assert capsys.readouterr().out.count("PartitionFilters: [isnotnull(shard") >= 3


def test_batches_form_full_corpus_and_new_shard_is_readable_without_rewrite(
    spark, tmp_path
):
    rows = enumerate_texts(
        [*EDGE_CASE_TEXTS, *[generate_text(seed, 20) for seed in range(200)]]
    )
    batches = [rows[:90], [], [*rows[90:], rows[9], (None, "no id"), (None, None)]]
    map_store = SlotMapStore(spark, str(tmp_path / "maps"), 64)
    written_batches = []
    for batch_id, batch in enumerate(batches, start=1):
        written_batches.append(
            (
                map_store.admit(batch_id, make_documents_df(spark, batch), 2),
                str(tmp_path / f"delivery-{batch_id}"),
            )
        )
        write_shards(make_documents_df(spark, batch), *written_batches[-1])
    resized_map = map_store.resize(3)
    corpus_df = make_documents_df(spark, sum(batches, []))
    assigned_df = assign_shards(corpus_df, map_store, 3)
    assert map_store.latest() == resized_map and (
        resized_map.version,
        resized_map.last_delivery,
    ) == (4, 3)

    shards = [
        read_shard(
            spark, corpus_df.schema, written_batches, resized_map, shard_id
        ).collect()
        for shard_id in range(3)
    ]
    assert sort_rows(row.record for shard in shards for row in shard) == collect_sorted(
        corpus_df
    )
    assignments = (
        (row.record.doc_id, shard_id)
        for shard_id, shard in enumerate(shards)
        for row in shard
    )
    assert sort_rows(assignments) == collect_sorted(assigned_df, "doc_id", "shard")
    with pytest.raises(ValueError, match="no shard 3"):
        read_shard(spark, corpus_df.schema, written_batches, resized_map, 3)


def test_admit_is_idempotent_and_rejects_gaps_in_batch_ids(spark, tmp_path):
    map_store = SlotMapStore(spark, str(tmp_path), 16)
    docs_df = make_documents_df(spark, enumerate_texts(["abc", None, "de"]))
    map_store.resize(2)
    first_map = map_store.admit(1, docs_df, 2)
    _ = map_store.resize(3)
    second_map = map_store.admit(2, docs_df, 3)
    assert (
        map_store.admit(1, docs_df, 2),
        map_store.admit(2, docs_df, 3),
        map_store.latest(),
    ) == (first_map, second_map, second_map)
    assert (sum(first_map.slot_bytes), sum(second_map.slot_bytes)) == (8, 16)
    with pytest.raises(ValueError, match="number 3"):
        map_store.admit(4, docs_df, 3)


def test_find_mismatched_slots_detects_missing_duplicated_and_modified_records(
    spark, tmp_path
):
    rows = [(1, "lost"), (2, "tripled"), (3, "altered"), (4, None)]
    map_store = SlotMapStore(spark, str(tmp_path / "maps"))
    assigned_df = assign_shards(make_documents_df(spark, rows), map_store, 2)
    # The stored copy is corrupted on purpose.
    corrupted_df = make_documents_df(spark, [*[rows[1]] * 3, (3, "ALTERED"), rows[3]])
    write_shards(corrupted_df, map_store.latest(), str(tmp_path / "shards"))
    stored_df = read_shards(
        spark, corrupted_df.schema, [(map_store.latest(), str(tmp_path / "shards"))]
    )
    mismatches_df = find_mismatched_slots(assigned_df, stored_df).join(
        assigned_df, ["shard", "virtual_slot"], "left"
    )
    assert collect_sorted(mismatches_df, "doc_id", "missing_rows", "missing_bytes") == [
        (1, 1, 5),
        (2, -2, -16),
        (3, 0, 0),
    ]


def test_sharding_by_text_colocates_duplicates(spark, tmp_path):
    docs_df = make_documents_df(
        spark, enumerate_texts([generate_text(i % 7, 9) for i in range(70)])
    )
    assigned_df = assign_shards(
        docs_df, SlotMapStore(spark, str(tmp_path)), 3, key="text"
    )
    assert len(set(collect_sorted(assigned_df, "text_crc32", "shard"))) == 7


def test_empty_input_returns_no_rows_and_distributes_slots_evenly(spark, tmp_path):
    map_store = SlotMapStore(spark, str(tmp_path))
    assert (
        collect_sorted(
            assign_shards(make_documents_df(spark, []), map_store, 8),
            "shard",
            "position",
        )
        == []
    )
    assert set(Counter(map_store.latest().owners).values()) == {512}


def test_balanced_shards_query_assigns_each_hash_slot_to_one_shard(spark, data_root):
    docs = pq.read_table(data_root / "sf0.01" / "documents.parquet").to_pylist()
    actual = queries.balanced_shards(spark, str(data_root / "sf0.01")).collect()
    assert sorted(
        (*row[:4], row.grown_shard, row.virtual_slot) for row in actual
    ) == sorted(
        (
            doc_id,
            len(data) + 1,
            zlib.crc32(data),
            "bytes",
            None,
            xxhash.xxh64_intdigest(b"%d" % doc_id, 42) % 4096,
        )
        for doc_id, data in ((doc["doc_id"], doc["text"].encode()) for doc in docs)
    )
    assert len({(row.virtual_slot, row.shard) for row in actual}) == len(
        {row.virtual_slot for row in actual}
    )
    assert_contiguous_positions([(row.shard, row.slot) for row in actual])
    assert len(get_shard_sizes(actual)) == 8 and max(
        get_shard_sizes(actual)
    ) < 1.01 * min(get_shard_sizes(actual))
