"""Window functions that scale to groups of any size.

A standard window processes each group in a single task. Here the rows are range-partitioned by the group
and sort keys, which splits a large group across consecutive partitions. The window runs within each partition,
and a carry value accounts for the preceding ones. ``order`` must uniquely identify a row within its group.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lag,
    lit,
    spark_partition_id,
    struct,
)

from leadline.cluster import materialize

Order = Sequence[Column | str]


def with_running_total(
    rows: DataFrame, keys: list[str], order: Order, amount: Column, name: str
) -> DataFrame:
    """Add column ``name`` with the cumulative sum of ``amount`` within each group, including the current row."""
    partitioned = _with_partition_carry(
        _range_partition(rows, keys, order), keys, amount, F.sum
    )
    window = (
        Window.partitionBy(*keys, "_slice")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    total = F.sum(amount).over(window) + coalesce("_carry", lit(0))
    return partitioned.select(*rows.columns, total.alias(name))


def with_row_number(
    rows: DataFrame, keys: list[str], order: Order, name: str
) -> DataFrame:
    """Add column ``name`` with the 1-based row number within each group. With no keys, all rows form one group."""
    return with_running_total(rows, keys, order, lit(1), name)


def with_previous(
    rows: DataFrame, keys: list[str], order: list[str], lag_columns: dict[str, str]
) -> DataFrame:
    """For each ``target: source`` in ``lag_columns``, add ``target`` with ``source`` from the group's previous row."""
    row = struct(*dict.fromkeys([*order, *lag_columns.values()]))
    partitioned = _with_partition_carry(
        _range_partition(rows, keys, order), keys, row, F.max
    )
    previous = coalesce(
        lag(row).over(Window.partitionBy(*keys, "_slice").orderBy(*order)), "_carry"
    )
    return partitioned.withColumn("_previous", previous).select(
        *rows.columns,
        *[
            col("_previous")[source].alias(target)
            for target, source in lag_columns.items()
        ]
    )


def _range_partition(rows: DataFrame, keys: list[str], order: Order) -> DataFrame:
    """Range-partition and materialize the rows. Range bounds are sampled, so recomputing could change them."""
    partitioned = rows.repartitionByRange(*keys, *order)
    return materialize(
        partitioned.withColumns(
            {"_slice": spark_partition_id(), "_everything": lit(True)}
        )
    )


def _with_partition_carry(
    partitioned: DataFrame, keys: list[str], value: Column, aggregate: Callable
) -> DataFrame:
    """Add ``_carry``, the aggregate of ``value`` over the group's preceding partitions.

    At most one group crosses each partition boundary, so there are fewer carry rows than partitions.
    """
    if len(partitioned.inputFiles()) == 1:
        return partitioned.withColumn("_carry", lit(None))
    group_keys = keys or ["_everything"]
    preceding_window = (
        Window.partitionBy(*group_keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carries = (
        partitioned.groupBy(*group_keys, "_slice")
        .agg(aggregate(value).alias("_value"))
        .select(
            *group_keys,
            "_slice",
            aggregate("_value").over(preceding_window).alias("_carry")
        )
        .where(col("_carry").isNotNull())
    )
    return partitioned.join(broadcast(carries), [*group_keys, "_slice"], "left")
