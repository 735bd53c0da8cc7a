"""Physical layout of tables in Parquet folders, with readers for DataFrames and SQL.

Files are sorted by key. A folder is partitioned by repository bucket, and the bucket count scales with its size, so a
small folder is unpartitioned. A table used mostly in joins can be bucketed by repository and commit instead.
"""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct

from leadline.cluster import COMPRESSION
from leadline.operators.joins import without_keys
from leadline.schemas import COMMIT_KEY, Table
from leadline.sources.files import SharedPath
from leadline.sources.scope import MAX_BUCKET_BITS, REPO_BUCKET, RepoScope, repo_bucket

BUCKET_BYTES_SETTING = "spark.leadline.bucketBytes"
DEFAULT_BUCKET_BYTES = 256 << 20

# Sorting takes many times the on-disk size of the rows, so each task handles only this many bytes of a bucket.
SORT_TASK_BYTES = 16 << 20

# Buckets are sized by uncompressed bytes, so compression does not add unrelated rows to a single-repository scan.
COMPRESSION_RATIO = 2

# Rows per Parquet page. Files are sorted, so a scan for a few repositories skips all other pages.
PAGE_ROWS = 1000

# Marker in the name of a folder that is partitioned by repository bucket.
BY_REPO = "by-repo"


class TableFolders(NamedTuple):
    """The folders that store a table. A row in ``patches`` overrides all earlier rows with the same key.

    ``last_serial`` is the high-water mark of the serial column, if known. If ``join_buckets`` is set, every folder has
    that many buckets on repository and commit. ``is_compact`` is reset by the next change.
    """

    base: tuple[str, ...] = ()
    patches: tuple[str, ...] = ()
    last_serial: int | None = None
    join_buckets: int = 0
    is_compact: bool = False


def compute_bucket_bits(spark: SparkSession, size: int) -> int:
    """Return how many times a folder of ``size`` bytes must be halved to fit the target bucket size."""
    return min(
        MAX_BUCKET_BITS,
        (COMPRESSION_RATIO * size // _get_bucket_bytes(spark)).bit_length(),
    )


def repartition_by_key_range(df: DataFrame, table: Table, bits: int) -> DataFrame:
    """Range-partition by bucket and key, so that a large repository is written by many tasks.

    A table without ``repo_name``, such as the input file manifest, is never bucketed, regardless of size.
    """
    if not bits or "repo_name" not in table.columns:
        return df.repartitionByRange(*table.key)
    num_partitions = (
        max(1, _get_bucket_bytes(df.sparkSession) // SORT_TASK_BYTES) << bits
    )
    return df.withColumn(REPO_BUCKET, repo_bucket(bits)).repartitionByRange(
        num_partitions, REPO_BUCKET, *table.key
    )


def assign_buckets(df: DataFrame, table: Table, bits: int) -> DataFrame:
    """Add the repository bucket column to rows read from files.

    Each task splits its own rows without a shuffle, unless the bucket count is high enough to produce small files.
    """
    if (
        _get_bucket_bytes(df.sparkSession) >> bits < SORT_TASK_BYTES
        or "repo_name" not in table.columns
    ):
        return repartition_by_key_range(df, table, bits)
    return df.withColumn(REPO_BUCKET, repo_bucket(bits))


def write_sorted(df: DataFrame, table: Table, path: str, join_buckets: int = 0) -> None:
    """Write a new folder of key-sorted files, partitioned by the bucket column if ``df`` has one."""
    options = {"parquet.page.row.count.limit": PAGE_ROWS, "path": path} | COMPRESSION
    if join_buckets:
        writer = df.repartition(join_buckets, *COMMIT_KEY).write.bucketBy(
            join_buckets, *COMMIT_KEY
        )
        with _temporary_table_name(df.sparkSession) as name:
            writer.sortBy(*table.key).saveAsTable(name, "parquet", **options)
    else:
        partition_columns = [column for column in df.columns if column == REPO_BUCKET]
        writer = df.sortWithinPartitions(*partition_columns, *table.key).write
        writer.partitionBy(*partition_columns).save(format="parquet", **options)


def read_rows(
    spark: SparkSession,
    table: Table,
    folders: TableFolders,
    scope: RepoScope | None = None,
) -> DataFrame:
    """Read the table with its patches applied. With ``scope``, return a superset of the rows in scope."""
    if not folders.base:
        return table.empty(spark)
    df = _scan(
        spark,
        table,
        table.schema.toNullable().toDDL(),
        folders.base,
        folders.join_buckets,
        scope,
    )
    if not folders.patches:
        return df
    patch_df = read_latest_patches(spark, table, folders, scope)
    unchanged_df = (
        df.join(patch_df, table.key, "left_anti")
        if folders.join_buckets
        else without_keys(df, patch_df, table.key)
    )
    return unchanged_df.unionByName(patch_df.where(~col("_removed")).drop("_removed"))


def read_latest_patches(
    spark: SparkSession,
    table: Table,
    folders: TableFolders,
    scope: RepoScope | None = None,
) -> DataFrame:
    """Return the latest patch record for each key, including the ``_removed`` tombstone flag."""
    columns = f"{table.schema.toNullable().toDDL()}, _removed BOOLEAN, _patch INT"
    df = _scan(spark, table, columns, folders.patches, folders.join_buckets, scope)
    if len(folders.patches) == 1:
        return df.drop("_patch")
    latest = max_by(struct(*table.values, "_removed"), "_patch").alias("newest")
    return df.groupBy(*table.key).agg(latest).select(*table.key, "newest.*")


def read_key_log(
    spark: SparkSession,
    table: Table,
    folders: TableFolders,
    scope: RepoScope | None = None,
) -> DataFrame:
    """Read all keys, scanning each folder once. The row with a key's highest ``_patch`` says if it is ``_removed``."""
    base_defaults = {"_removed": lit(False), "_patch": lit(-1)}
    keys_df = (
        read_rows(spark, table, folders._replace(patches=()), scope)
        .select(*table.key)
        .withColumns(base_defaults)
    )
    if not folders.patches:
        return keys_df
    columns = keys_df.schema.toNullable().toDDL()
    return keys_df.union(
        _scan(spark, table, columns, folders.patches, folders.join_buckets, scope)
    )


def create_view(
    spark: SparkSession, schema: str, table: Table, folders: TableFolders
) -> None:
    """Register a SQL view equivalent to ``read_rows``. Querying it does not require this package."""

    def build_union_sql(paths: tuple[str, ...], *extra_columns: str) -> str:
        """Union the non-empty folders. An empty bucketed or partitioned one has no file to infer a schema from."""
        columns = ", ".join([*table.casts(), *extra_columns])
        nonempty = [path for path in paths if SharedPath(spark, path).size()]
        return (
            " UNION ALL ".join(
                f"SELECT {columns} FROM parquet.{quote_identifier(p)}" for p in nonempty
            )
            or table.no_rows()
        )

    query = build_union_sql(folders.base)
    columns = ", ".join(table.columns)
    key = ", ".join(table.key)
    if folders.patches:
        query = f"""
            WITH patch AS (
                SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY _patch DESC) AS age
                FROM ({build_union_sql(folders.patches, "_removed", "_patch")}))
            SELECT {columns} FROM ({query}) LEFT ANTI JOIN patch USING ({key})
            UNION ALL SELECT {columns} FROM patch WHERE age = 1 AND NOT _removed"""
    spark.sql(
        f"CREATE OR REPLACE VIEW {quote_identifier(schema)}.{table.name} AS {query}"
    )


def quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _get_bucket_bytes(spark: SparkSession) -> int:
    return int(spark.conf.get(BUCKET_BYTES_SETTING, str(DEFAULT_BUCKET_BYTES)))


def _scan(
    spark: SparkSession,
    table: Table,
    columns: str,
    paths: tuple[str, ...],
    join_buckets: int,
    scope: RepoScope | None,
) -> DataFrame:
    def read_pruned(path: str) -> DataFrame:
        df = spark.read.schema(f"{columns}, {REPO_BUCKET} INT").parquet(path)
        return (df.where(scope.partitions()) if scope else df).drop(REPO_BUCKET)

    if join_buckets:
        dfs = [_scan_bucketed(spark, columns, path, join_buckets) for path in paths]
    else:
        partitioned = [
            path for path in paths if re.search(rf"/\d+-{BY_REPO}-\w+\Z", path)
        ]
        unpartitioned = [path for path in paths if path not in partitioned]
        dfs = [
            *map(read_pruned, partitioned),
            *(
                [spark.read.schema(columns).parquet(*unpartitioned)]
                if unpartitioned
                else []
            ),
        ]
    df = reduce(DataFrame.union, dfs)
    return df.where(scope.rows(table)) if scope else df


def _scan_bucketed(
    spark: SparkSession, columns: str, path: str, buckets: int
) -> DataFrame:
    """Read a bucketed folder.

    A union preserves the bucketing of filtered scans only through aliases, and Spark keeps only aliases with metadata.
    """
    location = path.replace("\\", "\\\\").replace("'", "\\'")
    clustering = f"CLUSTERED BY ({', '.join(COMMIT_KEY)}) INTO {buckets} BUCKETS"
    with _temporary_table_name(spark) as name:
        spark.sql(
            f"CREATE TABLE {name} ({columns}) USING parquet {clustering} LOCATION '{location}'"
        )
        df = spark.table(name)
    return df.select(
        *[
            col(column).alias(column, metadata={"buckets": buckets})
            for column in df.columns
        ]
    )


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark reads bucketing metadata only from its catalog. The table is external, so dropping it keeps its files.
    """
    name = f"leadline_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
