"""Find runs of consecutive positions (gaps and islands) in groups of any size."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, pmod, when

POSITIONS_PER_SLICE = 100_000


def find_consecutive_runs(
    df: DataFrame,
    keys: list[str],
    position_col: str,
    slice_size: int = POSITIONS_PER_SLICE,
) -> DataFrame:
    """Return one row per group and maximal run, with its bounds in ``run_first`` and ``run_last``.

    Positions must be unique within a group. Runs are first found within fixed-size slices of the positions.
    Only those that touch a slice boundary, at most two per slice, are then merged across slices.
    """
    unit_runs = df.select(
        *keys,
        floor(col(position_col) / slice_size).alias("_slice"),
        col(position_col).alias("run_first"),
        col(position_col).alias("run_last"),
    )
    slice_runs = _merge_adjacent_runs(unit_runs, [*keys, "_slice"])
    at_edge = (pmod("run_first", lit(slice_size)) == 0) | (
        pmod(col("run_last") + 1, lit(slice_size)) == 0
    )
    interior_id = when(~at_edge, col("run_first"))
    return _merge_adjacent_runs(
        slice_runs.withColumn("_finished", interior_id), [*keys, "_finished"]
    ).drop("_finished")


def _merge_adjacent_runs(runs: DataFrame, keys: list[str]) -> DataFrame:
    """Merge adjacent runs by grouping on the cumulative gap size, which is equal for adjacent runs."""
    window = (
        Window.partitionBy(*keys)
        .orderBy("run_first")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    cumulative_gap = col("run_last") - F.sum(
        col("run_last") - col("run_first") + 1
    ).over(window)
    return (
        runs.withColumn("_unused", cumulative_gap)
        .groupBy(*keys, "_unused")
        .agg(F.min("run_first").alias("run_first"), F.max("run_last").alias("run_last"))
        .drop("_unused")
    )
