"""Test helpers for building and comparing DataFrames."""

import json
from collections.abc import Callable
from datetime import datetime
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from leadline.schemas import Table

parse_ts = datetime.fromisoformat


def make_arrow_table(schema: StructType, rows: list[tuple]) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema.toNullable()))


def make_df(
    spark: SparkSession, table_or_ddl: Table | str, rows: list[tuple]
) -> DataFrame:
    """Create a DataFrame from ``rows`` with all columns nullable."""
    schema = (
        table_or_ddl.schema
        if isinstance(table_or_ddl, Table)
        else StructType.fromDDL(table_or_ddl)
    )
    return spark.createDataFrame(make_arrow_table(schema, rows), schema.toNullable())


def sort_rows(rows) -> list[tuple]:
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    return sort_rows((df.select(*columns) if columns else df).collect())


def count_rows_read(
    spark: SparkSession, action: Callable[[], object], log_dir: Path
) -> int:
    """Count the input rows read by ``action``, using an event log written to ``log_dir``, which must not exist yet."""
    return sum_task_metric(
        capture_spark_events(spark, action, log_dir), "Input Metrics", "Records Read"
    )


def sum_task_metric(events: list[dict], group: str, metric: str) -> int:
    return sum(
        event["Task Metrics"][group][metric]
        for event in events
        if "Task Metrics" in event
    )


def capture_spark_events(
    spark: SparkSession, action: Callable[[], object], log_dir: Path
) -> list[dict]:
    jvm = spark._jvm
    context = spark.sparkContext._jsc.sc()
    conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    log_uri = jvm.java.net.URI(log_dir.as_uri())
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), log_uri, conf
    )
    log_dir.mkdir()
    listener.start()
    context.addSparkListener(listener)
    try:
        action()
        context.listenerBus().waitUntilEmpty()
    finally:
        context.removeSparkListener(listener)
        listener.stop()
    return list(map(json.loads, (log_dir / "events").read_bytes().splitlines()))
