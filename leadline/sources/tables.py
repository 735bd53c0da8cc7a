"""Read tables, with their fixed schemas, from a store or a plain folder of ``<table>.parquet`` files."""

from pyspark.sql import DataFrame, SparkSession

from leadline.schemas import Table
from leadline.sources.store import Store


def read_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    return Store(spark, folder).require(table).read(table)


def read_tables(spark: SparkSession, folder: str, *tables: Table) -> list[DataFrame]:
    """Read multiple tables from the same snapshot."""
    return Store(spark, folder).require(*tables).read_all(*tables)
