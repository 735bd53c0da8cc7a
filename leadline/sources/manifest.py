"""Incremental file ingestion. A store keeps a manifest of the input files it has processed, with a digest of each."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat_ws, unix_micros

from leadline.cluster import materialize
from leadline.schemas import TEXT, Table
from leadline.sources.store import Change, Store

PROCESSED_FILES = Table.declare(
    "files_read", key={"path": TEXT}, required={"digest": TEXT}
)


class UnprocessedInput(NamedTuple):
    """Input ``rows`` and the ``changes`` that mark their files as processed, to be committed with the output."""

    rows: DataFrame
    changes: list[Change]


def read_unprocessed_rows(
    store: Store, source: Store, *tables: Table
) -> UnprocessedInput:
    """Read at least the rows from the files in ``source`` that ``store`` has not processed.

    The ``tables`` must share a schema. A digest consists of file size and modification time, so detecting new files
    does not open them. A table with patches is not a simple union of its files, so it is read in full.
    """
    spark = store.spark
    folders = {table: source.require(table).folders(table) for table in tables}
    df = tables[0].empty(spark)
    for table in tables:
        df = df.union(source.read(table)) if folders[table].patches else df
    if not (
        unpatched_paths := [
            path
            for entry in folders.values()
            if not entry.patches
            for path in entry.base
        ]
    ):
        return UnprocessedInput(df, [])
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(unpatched_paths)
    )
    digest = concat_ws(":", "length", unix_micros("modificationTime")).alias("digest")
    unprocessed_files_df = materialize(
        store.merging(PROCESSED_FILES, files_df.select("path", digest)).rows
    )
    if not (
        paths := [path for (path,) in unprocessed_files_df.select("path").collect()]
    ):
        return UnprocessedInput(df, [])
    df = df.union(spark.read.schema(tables[0].schema).parquet(*paths))
    return UnprocessedInput(
        df, [Change("upsert", PROCESSED_FILES, unprocessed_files_df)]
    )


def reset_processed_files(store: Store) -> list[Change]:
    """Return the changes that force all files to be reprocessed, for when the store has lost rows loaded from them."""
    return (
        [Change("replace", PROCESSED_FILES, PROCESSED_FILES.empty(store.spark))]
        if store.has(PROCESSED_FILES)
        else []
    )
