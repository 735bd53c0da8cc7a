"""Compare two versions of a keyed table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, when


def with_merge_outcome(
    df: DataFrame, existing: DataFrame, keys: list[str]
) -> DataFrame:
    """Add ``outcome``, marking each row as ``inserted``, ``updated`` or ``unchanged`` relative to ``existing``."""
    values = _values(existing, keys)
    outcome = (
        when(col("_before").isNull(), "inserted")
        .when(values == col("_before"), "unchanged")
        .otherwise("updated")
    )
    existing_values = existing.select(*keys, values.alias("_before"))
    return df.join(existing_values, keys, "left").select(
        *df.columns, outcome.alias("outcome")
    )


def get_changed_rows(df: DataFrame, existing: DataFrame, keys: list[str]) -> DataFrame:
    """Return the rows that are new or updated relative to ``existing``."""
    return (
        with_merge_outcome(df, existing, keys)
        .where(col("outcome") != "unchanged")
        .drop("outcome")
    )


def _values(df: DataFrame, keys: list[str]) -> Column:
    """Pack the non-key columns into a struct for null-safe comparison."""
    return struct(
        lit(True).alias("_present"),
        *[column for column in df.columns if column not in keys]
    )
