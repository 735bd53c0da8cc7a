"""Size-balanced sharding using a fixed set of virtual slots.

Each record key hashes permanently to one of a few thousand slots, and a small versioned map assigns slots to shards.
When the corpus becomes skewed or a shard is added, the map is updated and only records in reassigned slots move.
Spark aggregates bytes per slot, and only those totals are collected to the driver. The map stores the totals, so
ingesting a new batch scans only that batch, and adding a shard requires no scan.
"""

import json
from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from functools import reduce
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    from_json,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from leadline.cluster import materialize
from leadline.operators.ordering import with_row_number
from leadline.sources.files import SharedPath

NUM_SLOTS = 4096

# Rebalancing stops once the largest and smallest shards differ by at most this fraction of the mean load.
IMBALANCE_TOLERANCE = 0.002


@dataclass(frozen=True)
class SlotMap:
    """One ``version`` of the slot-to-shard assignment for ``shards`` shards.

    The assignment is balanced on ``slot_bytes``, the per-slot totals for all batches through ``last_delivery``.
    """

    version: int
    shards: int
    owners: tuple[int, ...]
    slot_bytes: tuple[int, ...]
    last_delivery: int = 0

    @classmethod
    def unassigned(cls, num_slots: int = NUM_SLOTS) -> "SlotMap":
        """Return the initial map (version 0), with every slot unassigned."""
        return cls(0, 0, (-1,) * num_slots, (0,) * num_slots)

    def shard_of(self, slot: Column) -> Column:
        return _int_array_lit(self.owners)[slot]

    def moved_since(self, previous: "SlotMap") -> list[int]:
        """Return the slots reassigned since the ``previous`` map, whose records must be copied."""
        return [
            slot
            for slot, (old, new) in enumerate(
                zip(previous.owners, self.owners, strict=True)
            )
            if old != new
        ]

    def rebalanced(
        self,
        slot_bytes: np.ndarray,
        num_shards: int,
        tolerance: float = IMBALANCE_TOLERANCE,
    ) -> "SlotMap":
        """Return the next version, balanced by bytes across ``num_shards`` shards, or this map if nothing changed.

        Unassigned slots go to the least-loaded shard, largest first. Slots then move greedily from larger to smaller
        shards, each time choosing the move that reduces the imbalance most. All other slots keep their assignment.
        """
        if not 1 <= num_shards <= len(self.owners):
            raise ValueError("shards must be between 1 and the number of slots")
        # Give empty slots a small weight so that future records are distributed across all shards.
        weights = slot_bytes + 1 / len(self.owners)
        owners = np.array(self.owners)
        is_assigned = (owners >= 0) & (owners < num_shards)
        loads = np.bincount(
            owners[is_assigned], weights[is_assigned], num_shards
        ).astype(float)
        for slot in sorted(
            np.flatnonzero(~is_assigned), key=lambda slot: -weights[slot]
        ):
            owners[slot] = loads.argmin()
            loads[owners[slot]] += weights[slot]
        while np.ptp(loads) > tolerance * loads.mean():
            least_loaded = loads.argmin()
            gains = slot_bytes * (loads[owners] - loads[least_loaded] - weights)
            slot = gains.argmax()
            if gains[slot] < 1:
                break
            loads[owners[slot]] -= weights[slot]
            loads[least_loaded] += weights[slot]
            owners[slot] = least_loaded
        updated = replace(
            self,
            shards=num_shards,
            owners=tuple(owners.tolist()),
            slot_bytes=tuple(slot_bytes.tolist()),
        )
        return self if updated == self else replace(updated, version=self.version + 1)


class SlotMapStore:
    """Stores every version of a corpus's slot map as an immutable JSON file under a shared ``path``."""

    def __init__(self, spark: SparkSession, path: str, num_slots: int = NUM_SLOTS):
        self._folder = SharedPath(spark, path)
        self._slots = num_slots

    def latest(self) -> SlotMap:
        """Return the latest version. The first version fixes the slot count; later ``num_slots`` values are ignored."""
        versions = [
            int(name.removesuffix(".json"))
            for name in self._folder.names()
            if name.endswith(".json")
        ]
        return self.read(max(versions)) if versions else SlotMap.unassigned(self._slots)

    def read(self, version: int) -> SlotMap:
        stored = json.loads(self._file(version).read_text())
        return SlotMap(
            **stored | {name: tuple(stored[name]) for name in ("owners", "slot_bytes")}
        )

    def rebalance(
        self,
        record_stats: DataFrame,
        num_shards: int,
        tolerance: float = IMBALANCE_TOLERANCE,
    ) -> SlotMap:
        """Rebalance the map from the ``compute_record_stats`` output for the full corpus, and save it if it changed."""
        current = self.latest()
        return self._store(
            current,
            current.rebalanced(
                _sum_bytes_per_slot(record_stats, len(current.owners)),
                num_shards,
                tolerance,
            ),
        )

    def admit(
        self,
        batch_id: int,
        docs: DataFrame,
        num_shards: int,
        key: str = "doc_id",
        tolerance: float = IMBALANCE_TOLERANCE,
    ) -> SlotMap:
        """Incrementally rebalance the map for a new batch of ``docs``, without rescanning earlier batches.

        Batch ids are consecutive from 1. The call is idempotent, so a failed job can be retried: replaying a batch
        changes nothing and returns the version that first included it. Every row is counted, as in ``assign_shards``.
        """
        current = self.latest()
        if not 1 <= batch_id <= current.last_delivery + 1:
            raise ValueError(
                f"The next delivery is number {current.last_delivery + 1}, not {batch_id}"
            )
        if batch_id <= current.last_delivery:
            versions = range(1, current.version + 1)
            return self.read(
                versions[
                    bisect_left(
                        versions, batch_id, key=lambda v: self.read(v).last_delivery
                    )
                ]
            )
        num_slots = len(current.owners)
        totals = (
            _sum_bytes_per_slot(compute_record_stats(docs, num_slots, key), num_slots)
            + current.slot_bytes
        )
        updated = current.rebalanced(totals, num_shards, tolerance)
        return self._store(
            current,
            replace(updated, version=current.version + 1, last_delivery=batch_id),
        )

    def resize(
        self, num_shards: int, tolerance: float = IMBALANCE_TOLERANCE
    ) -> SlotMap:
        """Rebalance the map across ``num_shards`` shards using the stored totals, without running a Spark job."""
        current = self.latest()
        return self._store(
            current,
            current.rebalanced(np.array(current.slot_bytes), num_shards, tolerance),
        )

    def _store(self, current: SlotMap, updated: SlotMap) -> SlotMap:
        if updated is not current:
            self._file(updated.version).create_text(json.dumps(asdict(updated)))
        return updated

    def _file(self, version: int) -> SharedPath:
        return self._folder / f"{version:010}.json"


def virtual_slot(num_slots: int, key: str = "doc_id") -> Column:
    """Hash a record's key to a slot. Records with a null key are hashed by text to avoid skewing a single slot."""
    hashed = when(col(key).isNull(), xxhash64("text")).otherwise(
        xxhash64(col(key).cast("string"))
    )
    return pmod(hashed, lit(num_slots)).cast("int").alias("virtual_slot")


def compute_record_stats(
    docs: DataFrame, num_slots: int = NUM_SLOTS, key: str = "doc_id"
) -> DataFrame:
    """Return ``doc_id``, ``virtual_slot``, ``size`` (UTF-8 text bytes plus a separator) and ``text_crc32`` per row."""
    return docs.select(
        "doc_id", virtual_slot(num_slots, key), *_size_and_checksum_columns("text")
    )


def assign_shards(
    docs: DataFrame, store: SlotMapStore, num_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Rebalance the stored map for ``docs`` and return each row's shard assignment, size and checksum.

    The result has the ``compute_record_stats`` columns plus ``shard``, ``position`` (consecutive from 0 within the
    shard, ordered by slot and id) and ``map_version``. The text is scanned once and never shuffled.

    - Null text is treated as empty and has size 1. Text is never truncated.
    - Rows with the same key share a slot, and duplicate rows each get their own position. Identical texts with
      different ids are distributed across shards, however many there are; pass ``key="text"`` to colocate them.
    - Shard sizes differ by at most the size of one slot or by ``IMBALANCE_TOLERANCE``, whichever is larger.
    - Other columns are ignored. Empty input returns an empty result and a map with slots divided evenly among shards.
    """
    record_stats = materialize(
        compute_record_stats(docs, len(store.latest().owners), key)
    )
    slot_map = store.rebalance(record_stats, num_shards)
    assigned = record_stats.withColumns(
        {
            "shard": slot_map.shard_of(col("virtual_slot")),
            "copy": monotonically_increasing_id(),
        }
    )
    numbered = with_row_number(
        assigned,
        ["shard"],
        ["virtual_slot", "doc_id", "text_crc32", "copy"],
        "position",
    )
    position = (col("position") - 1).alias("position")
    return numbered.select(
        *record_stats.columns,
        "shard",
        position,
        lit(slot_map.version).alias("map_version"),
    )


def write_shards(
    docs: DataFrame,
    slot_map: SlotMap,
    path: str,
    key: str = "doc_id",
    since: SlotMap | None = None,
) -> None:
    """Write each row of ``docs`` to ``path/shard=N`` as a ``record`` struct with its ``virtual_slot``.

    The path must not already exist. If ``since`` is given, only slots reassigned since that version are written,
    which is all that shard consumers need to fetch. Multiple tasks can write one shard, each covering a slot range.
    """
    slot = col("virtual_slot")
    rows = docs.select(
        virtual_slot(len(slot_map.owners), key), struct("*").alias("record")
    )
    rows = rows.withColumn("shard", slot_map.shard_of(slot))
    if since is not None:
        rows = rows.where(col("shard") != since.shard_of(slot))
    sort_cols = ["shard", "virtual_slot", "record.doc_id"]
    rows.repartitionByRange(*sort_cols).sortWithinPartitions(
        *sort_cols
    ).write.partitionBy("shard").parquet(path)


def read_shards(
    spark: SparkSession,
    record_schema: StructType,
    versions: Sequence[tuple[SlotMap, str]],
) -> DataFrame:
    """Read each ``record`` exactly once, with its ``virtual_slot`` and its ``shard`` under the last of ``versions``.

    Each version is a (slot map, path) pair written by ``write_shards`` from the same corpus. The first is a full
    snapshot, and each later one is a delta ``since`` the previous version. A slot is read from the version that last
    reassigned it, even if it moved back to an earlier shard. Filtering on ``shard`` prunes all other partitions.
    """
    source_indices = np.zeros(len(versions[0][0].owners), int)
    for index, ((previous, _), (current, _)) in enumerate(pairwise(versions), start=1):
        source_indices[current.moved_since(previous)] = index
    source_index = _int_array_lit(source_indices.tolist())[col("virtual_slot")]
    reader = spark.read.schema(_shard_schema(record_schema))
    dfs = [
        reader.parquet(path).where(source_index == index)
        for index, (_, path) in enumerate(versions)
    ]
    return reduce(DataFrame.union, dfs)


def read_shard(
    spark: SparkSession,
    record_schema: StructType,
    batches: Sequence[tuple[SlotMap, str]],
    slot_map: SlotMap,
    shard: int,
) -> DataFrame:
    """Read each ``record`` that ``slot_map`` assigns to ``shard``, with its ``virtual_slot``, from its original files.

    Each batch is a (slot map, path) pair for new records that ``write_shards`` wrote under that map. This lets a
    rebalance take effect before any files are copied. Only partitions that owned the slots at write time are scanned.
    """
    if not 0 <= shard < slot_map.shards:
        raise ValueError(f"Version {slot_map.version} of the map has no shard {shard}")
    reader = spark.read.schema(_shard_schema(record_schema))
    is_owned = np.array(slot_map.owners) == shard
    dfs = [
        reader.parquet(path).where(
            col("shard").isin(np.unique(np.array(batch_map.owners)[is_owned]).tolist())
        )
        for batch_map, path in batches
    ]
    return (
        reduce(DataFrame.union, dfs)
        .where(slot_map.shard_of(col("virtual_slot")) == shard)
        .drop("shard")
    )


def find_mismatched_slots(assigned: DataFrame, stored: DataFrame) -> DataFrame:
    """Return each ``shard`` and ``virtual_slot`` where the ``read_shards`` and ``assign_shards`` outputs disagree.

    ``missing_rows`` and ``missing_bytes`` are negative if there is extra data, and both 0 if only checksums differ.
    Both sides are pre-aggregated by slot before the shuffle, and duplicate records are counted separately.
    """
    actual = stored.select(
        "shard",
        "virtual_slot",
        "record.doc_id",
        *_size_and_checksum_columns("record.text"),
    )
    signed = assigned.select(*actual.columns, lit(1).alias("sign")).union(
        actual.withColumn("sign", lit(-1))
    )
    sign = col("sign")
    checksum = xxhash64("doc_id", "size", "text_crc32").cast("decimal(26, 0)")
    deltas = {
        "missing_rows": sign,
        "missing_bytes": sign * col("size"),
        "checksum": sign * checksum,
    }
    agg_exprs = [F.sum(delta).alias(name) for name, delta in deltas.items()]
    return (
        signed.groupBy("shard", "virtual_slot")
        .agg(*agg_exprs)
        .where("checksum != 0")
        .drop("checksum")
    )


def _sum_bytes_per_slot(record_stats: DataFrame, num_slots: int) -> np.ndarray:
    aggregated = (
        record_stats.groupBy("virtual_slot").agg(F.sum("size").alias("size")).toArrow()
    )
    totals = np.zeros(num_slots, np.int64)
    totals[aggregated["virtual_slot"].to_numpy()] = aggregated["size"].to_numpy()
    return totals


def _shard_schema(record_schema: StructType) -> StructType:
    return (
        StructType()
        .add("virtual_slot", "integer")
        .add("record", record_schema)
        .add("shard", "integer")
    )


def _size_and_checksum_columns(text_col: str) -> list[Column]:
    text_bytes = coalesce(col(text_col).cast("string"), lit("")).cast("binary")
    return [
        (octet_length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
    ]


def _int_array_lit(values: Sequence[int]) -> Column:
    return from_json(lit(json.dumps(values)), "array<int>")
