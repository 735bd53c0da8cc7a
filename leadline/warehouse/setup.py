"""Create and describe a warehouse."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, count, inline, lit, struct

from leadline.schemas import MAX_TEXT_LENGTH, REJECTS, REPOS, WAREHOUSE_TABLES, Table
from leadline.sources.store import Change, Store
from leadline.warehouse.maintenance import all_tables, free_storage


def reset_warehouse(store: Store, first_repo: str) -> None:
    """Recreate all tables empty and register ``first_repo`` in a single commit.

    No existing rows are read, so this also works on a corrupted warehouse. A ``LeftoverWarning`` lists any directories
    from earlier runs that still contain the dropped rows.
    """
    if len(first_repo) > MAX_TEXT_LENGTH:
        raise ValueError(f"A repository name has at most {MAX_TEXT_LENGTH} characters")
    store.check_reachable()
    contents = {
        table: table.empty(store.spark)
        for table in (*WAREHOUSE_TABLES, REJECTS, *all_tables(store))
    }
    contents[REPOS] = store.spark.range(1, numPartitions=1).select(
        lit(first_repo).alias("repo_name")
    )
    store.commit(Change("replace", table, df) for table, df in contents.items())
    free_storage(store)


def describe_tables(
    store: Store, tables: Iterable[Table] = WAREHOUSE_TABLES
) -> DataFrame:
    """Return one row per column in the stored files, with its declared constraints and the table's row count."""
    return reduce(DataFrame.union, [_describe_table(store, table) for table in tables])


def _describe_table(store: Store, table: Table) -> DataFrame:
    stored_schema = store.spark.read.parquet(*store.folders(table).base).schema
    columns = [
        struct(
            lit(table.name).alias("table_name"),
            lit(field.name).alias("column_name"),
            lit(ordinal).alias("ordinal"),
            lit(field.dataType.simpleString()).alias("data_type"),
            lit(table.schema[field.name].nullable).alias("is_nullable"),
            lit(field.name in table.key).alias("in_key"),
        )
        for ordinal, field in enumerate(stored_schema, start=1)
    ]
    return (
        store.read(table)
        .agg(count("*").alias("row_count"))
        .select(inline(array(*columns)), "row_count")
    )
