"""Shared helpers for the predefined queries."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date, datetime

from pyspark.sql import SparkSession

from leadline.cluster import new_scratch_path
from leadline.schemas import Table
from leadline.sources.files import SharedPath
from leadline.sources.jdbc import Database, embedded_database
from leadline.sources.store import Store

# The default as-of date and run time are fixed so that query results are deterministic.
AS_OF = date(2025, 6, 15)
RUN_TIME = datetime(2025, 6, 15, 2)


def create_empty_store(spark: SparkSession) -> Store:
    return Store(spark, new_scratch_path(spark, "store"))


def copy_store(spark: SparkSession, folder: str, *tables: Table) -> Store:
    """Create a store initialized with a copy of ``tables`` from ``folder``."""
    store = create_empty_store(spark)
    store.adopt(Store(spark, folder), *tables)
    return store


@contextmanager
def trial_database(spark: SparkSession) -> Iterator[Database]:
    """Yield an empty embedded database, configured through a JDBC URL file like a production database."""
    with embedded_database(spark) as url:
        url_file = new_scratch_path(spark, "database-address")
        SharedPath(spark, url_file).create_text(url)
        yield Database.from_file(spark, url_file)
