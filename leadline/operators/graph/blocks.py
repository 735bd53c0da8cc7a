"""Partition commits into blocks of bounded size, packing small repositories together and splitting large ones."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from itertools import chain

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    when,
    xxhash64,
)
from pyspark.sql.types import StructField, StructType

from leadline.cluster import (
    SHUFFLE_PARTITIONS_SETTING,
    materialize,
    get_target_parallelism,
)
from leadline.operators.graph import kernels
from leadline.operators.joins import join_lookup, disable_broadcast, with_lookup_value
from leadline.schemas import COMMIT_KEY

BLOCK_ROWS_SETTING = "spark.leadline.blockRows"
DEFAULT_BLOCK_ROWS = 50_000

# A task sorts all of its packed blocks together, so use at least one partition per this many rows.
PACKED_ROWS_PER_TASK = 200_000

# Maximum number of large repositories to select with an IN filter and with a broadcast join, respectively.
MAX_LISTED_NAMES = 256
MAX_BROADCAST_NAMES = 200_000

# A history is wide if more than this fraction of its commits have a child in another block.
WIDE_HISTORY_ENTRY_RATIO = 0.125

# Range boundaries are sampled, so target this fraction of the block size to fit each partition in one block.
PARTITION_FILL_FACTOR = 0.85

GRAPH_COLUMNS = [*COMMIT_KEY, "parents", "author_ts"]
PLACEMENT_COLUMNS = ["block", "is_entry"]

# Pickle the kernels by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(kernels)


@dataclass(frozen=True)
class Graph:
    """A commit graph split by repository size into two DataFrames, processed separately and unioned by ``rows``.

    ``packed`` holds the repositories that can share a block, each with its ``block`` ID. ``large`` holds the
    rest, if any. After ``cut``, these also have a ``block`` ID, and ``is_entry`` flags the entries: commits
    with a child in another block. ``large_rows`` is their approximate row count and ``largest`` is that of
    the largest repository. ``entry_share`` is the highest fraction of entries in any large repository.
    """

    packed: DataFrame
    large: DataFrame | None
    large_rows: int
    largest: int
    entry_share: float = 0

    @property
    def is_wide(self) -> bool:
        """Whether any repository has too many entries to contract efficiently."""
        return self.entry_share > WIDE_HISTORY_ENTRY_RATIO

    @property
    def width(self) -> float:
        """The number of concurrent branches, estimated from the entries per full block."""
        return self.entry_share * _get_block_rows(self.packed)

    @classmethod
    def of(cls, commits: DataFrame) -> "Graph":
        """Build a partitioned graph from a DataFrame with one row per commit."""
        return cls.by_size(commits).cut("author_ts")

    @classmethod
    def by_size(cls, df: DataFrame, contracted: bool = False) -> "Graph":
        """Classify repositories as packed or large by row count, without splitting the large ones into blocks yet.

        Repositories of up to half a block are packed, and no packed block exceeds the block size.
        ``contracted`` repositories are few and expensive to contract further, so each may fill a whole block.
        """
        block_rows = _get_block_rows(df)
        num_blocks = 4 * df.sparkSession.sparkContext.defaultParallelism
        sizes = df.groupBy("repo_name").count()
        size = col("count")
        is_large = size > (block_rows if contracted else block_rows // 2)
        row_totals = [
            F.sum(when(condition, size).otherwise(0))
            for condition in (~is_large, is_large)
        ]
        capped_names = F.slice(
            collect_list(when(is_large, col("repo_name"))), 1, MAX_LISTED_NAMES
        )
        block_stats = (
            sizes.groupBy(_hash_block_id(num_blocks))
            .agg(*row_totals, count_if(is_large), F.max(size), capped_names)
            .collect()
        )
        _, packed_counts, *large_stats, max_sizes, name_lists = zip(
            *block_stats or [(0, 0, 0, 0, 0, [])]
        )
        large_rows, num_large_repos = map(sum, large_stats)
        large = None
        if num_large_repos > MAX_LISTED_NAMES:
            large_names = materialize(sizes.where(is_large).select("repo_name"))
            df, large = [
                _join_on_repo_name(df, large_names, num_large_repos, how)
                for how in ("left_anti", "left_semi")
            ]
        elif num_large_repos:
            df, large = _split_by_repo_names(
                df, sorted(chain.from_iterable(name_lists))
            )
        if max(packed_counts) <= block_rows:
            packed = df.withColumn("block", _hash_block_id(num_blocks))
        else:
            packed = _pack_repos_into_blocks(
                df,
                sizes.where(~is_large),
                max(num_blocks, 2 * sum(packed_counts) // block_rows),
            )
        return cls(
            _repartition_by_block(packed, sum(packed_counts)),
            large,
            large_rows,
            max(max_sizes),
        )

    def cut(self, *order_by: str) -> "Graph":
        """Range-partition the large repositories into blocks by ``order_by``. Block size is bounded even with ties."""
        if self.large is None:
            return self
        blocks, entries = _split_into_blocks(self.large, order_by, self.large_rows)
        return replace(
            self,
            large=_flag_entries(blocks, entries),
            entry_share=_max_entry_ratio(blocks, entries),
        )

    def of_blocks(self, blocks: DataFrame) -> "Graph":
        """Return a subgraph of the large repositories containing only ``blocks``, to be contracted as is."""
        return replace(self, packed=blocks.limit(0), large=blocks, entry_share=0)

    def merge_rows(self, *aggregates: Column) -> "Graph":
        """Aggregate to one row per commit. Packed repositories need no additional shuffle."""
        return self.transform(
            lambda df: df.groupBy(*_placement_columns(df), *COMMIT_KEY).agg(*aggregates)
        )

    def select(self, *columns: Column | str) -> "Graph":
        return self.transform(lambda df: df.select(*_placement_columns(df), *columns))

    def with_columns(self, **columns: Column) -> "Graph":
        """Add or replace columns. Edges may be removed from ``parents`` but not added."""
        return self.transform(lambda df: df.withColumns(columns))

    def where(self, condition: Column) -> "Graph":
        return self.transform(lambda df: df.where(condition))

    def transform(self, step: Callable[[DataFrame], DataFrame]) -> "Graph":
        return replace(
            self,
            packed=step(self.packed),
            large=None if self.large is None else step(self.large),
        )

    def rows(self) -> DataFrame:
        stripped = self.transform(lambda df: df.drop(*PLACEMENT_COLUMNS))
        return (
            stripped.packed
            if stripped.large is None
            else stripped.packed.unionByName(stripped.large)
        )


def per_block(
    blocks: DataFrame,
    kernel: Callable[..., pa.Table],
    schema: StructType | str | None = None,
    **kwargs,
) -> DataFrame:
    """Apply ``kernel`` to each block. The output ``schema`` defaults to the input columns."""

    def apply_kernel(block: pa.Table) -> pa.Table:
        return kernel(block, **kwargs)

    default_schema = StructType(
        [StructField(field.name, field.dataType) for field in blocks.schema]
    )
    return blocks.groupBy("block").applyInArrow(apply_kernel, schema or default_schema)


def with_entry_flag(blocks: DataFrame, *group_columns: str) -> DataFrame:
    """Add ``is_entry``, considering only edges between commits with equal values in ``group_columns``."""
    references = blocks.withColumn(
        "commit_hash", explode(array_append("parents", col("commit_hash")))
    )
    entry_flags = references.groupBy(*COMMIT_KEY, *group_columns).agg(
        (F.min("block") < F.max("block")).alias("is_entry")
    )
    return _flag_entries(blocks, materialize(entry_flags.where("is_entry")))


def _get_block_rows(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(BLOCK_ROWS_SETTING, str(DEFAULT_BLOCK_ROWS)))


def _hash_block_id(num_blocks: int) -> Column:
    return pmod(xxhash64("repo_name"), lit(num_blocks))


def _pack_repos_into_blocks(
    df: DataFrame, sizes: DataFrame, num_blocks: int
) -> DataFrame:
    """Hash repositories into ``num_blocks`` blocks, moving those that do not fit to overflow blocks.

    Blocks are half full on average, so few repositories move. Those whose running totals end in the same half-block
    interval share an overflow block, which keeps it within the size limit. A repository over half a block gets its own.
    """
    block_rows = _get_block_rows(df)
    size = col("count")
    running_window = (
        Window.partitionBy(_hash_block_id(num_blocks))
        .orderBy(size, "repo_name")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    overflow_repos = sizes.withColumn("filled", F.sum(size).over(running_window)).where(
        col("filled") > block_rows
    )
    overflow_index = 2 * ceil(col("filled") / (block_rows // 2)) + (
        size > block_rows // 2
    ).cast("int")
    overflow_lookup = materialize(
        overflow_repos.select("repo_name", overflow_index.alias("_further"))
    )
    block_id = _hash_block_id(num_blocks) + num_blocks * coalesce("_further", lit(0))
    return with_lookup_value(df, overflow_lookup, "repo_name", "_further").select(
        *df.drop("block").columns, block_id.alias("block")
    )


def _repartition_by_block(packed: DataFrame, num_rows: int) -> DataFrame:
    """Repartition by block, exceeding the session's shuffle partition count if ``num_rows`` requires it."""
    num_partitions = 1 + num_rows // PACKED_ROWS_PER_TASK
    if num_partitions <= int(packed.sparkSession.conf.get(SHUFFLE_PARTITIONS_SETTING)):
        return packed.repartition("block")
    return packed.repartition(num_partitions, "block")


def _split_by_repo_names(
    df: DataFrame, repo_names: list[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the rows not in ``repo_names`` and the rows in ``repo_names``, in that order.

    Even a tiny broadcast allocates a full memory page on the driver for each job of each pass. A filter avoids
    that, and predicate pushdown lets the scans skip row groups.
    """
    repo_name = col("repo_name")
    return df.where(~repo_name.isin(repo_names) | repo_name.isNull()), df.where(
        repo_name.isin(repo_names)
    )


def _join_on_repo_name(
    df: DataFrame, repo_names: DataFrame, count: int, how: str
) -> DataFrame:
    if count <= MAX_BROADCAST_NAMES:
        return df.join(broadcast(repo_names), "repo_name", how)
    return join_lookup(df, repo_names, ["repo_name"], how)


def _placement_columns(df: DataFrame) -> list[str]:
    return [column for column in PLACEMENT_COLUMNS if column in df.columns]


def _split_into_blocks(
    commits: DataFrame, order_by: tuple[str, ...], num_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Range-partition the commits into blocks and return the blocks and their entries.

    A block cannot span partitions, and a small block has as many cross-block edges as a full one. Each partition
    therefore gets nearly a full block of rows, even if that leaves cores idle.
    """
    sort_key = ["repo_name", *order_by, "commit_hash"]
    block_rows = _get_block_rows(commits)
    num_partitions = min(
        get_target_parallelism(commits.sparkSession),
        1 + int(num_rows / (PARTITION_FILL_FACTOR * block_rows)),
    )
    sorted_df = commits.repartitionByRange(
        num_partitions, *sort_key
    ).sortWithinPartitions(*sort_key)
    sorted_df = sorted_df.withColumns(
        {"block": monotonically_increasing_id(), "exits": col("parents")}
    )

    def split_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return kernels.split_batches_into_blocks(batches, block_rows)

    blocks = materialize(sorted_df.mapInArrow(split_partition, sorted_df.schema))
    entries = blocks.select(
        "repo_name", explode("exits").alias("commit_hash"), lit(True).alias("is_entry")
    )
    return blocks.drop("exits"), materialize(entries.distinct())


def _flag_entries(blocks: DataFrame, entries: DataFrame) -> DataFrame:
    """Join in ``is_entry``. Entries are not broadcast: they grow with history length and width, and every pass reads them."""
    return blocks.join(
        disable_broadcast(entries), entries.drop("is_entry").columns, "left"
    ).fillna(False, ["is_entry"])


def _max_entry_ratio(blocks: DataFrame, entries: DataFrame) -> float:
    combined = entries.unionByName(blocks.select("repo_name"), allowMissingColumns=True)
    ratios = combined.groupBy("repo_name").agg(
        (F.count("is_entry") / count_if(isnull("is_entry"))).alias("share")
    )
    return ratios.agg(F.max("share")).first()[0] or 0
