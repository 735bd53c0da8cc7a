"""Document keys and helpers for joining per-document results back to the source rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64


def doc_key() -> Column:
    """Build a join key from the document ID and a hash of the text. It is never null, so joins on it drop no rows."""
    return struct("doc_id", xxhash64(_text_or_empty()).alias("text_hash")).alias(
        "doc_key"
    )


def doc_sort_key() -> Column:
    """Build a sort key that orders ``doc_key`` by ID, nulls last, breaking ties by text hash."""
    return struct(col("doc_key.doc_id").isNull().alias("unnamed"), "doc_key")


def select_keyed_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_key``, ``text`` with nulls replaced by empty strings, and any ``extra_cols``."""
    return docs.select(doc_key(), _text_or_empty().alias("text"), *extra_cols)


def select_keyed_rows(docs: DataFrame) -> DataFrame:
    """Select ``doc_key`` and nest all input columns in a ``row`` struct to avoid column name collisions."""
    return docs.select(doc_key(), struct("*").alias("row"))


def align_key_type(df: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Cast ``doc_key`` to its exact type in ``reference_df``, so their join can reuse an aggregation's shuffle."""
    return df.withColumn(
        "doc_key", col("doc_key").cast(reference_df.schema["doc_key"].dataType)
    )


def exclude_docs(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc_key`` is not in ``excluded``."""
    return (
        select_keyed_rows(docs)
        .join(excluded.select("doc_key"), "doc_key", "left_anti")
        .select("row.*")
    )


def clean_binary_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one 0/1 ``label`` per ``doc_id``, dropping other values, null IDs and IDs with conflicting labels."""
    return (
        labels.select("doc_id", col(label_col).alias("label"))
        .where(col("doc_id").isNotNull() & col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").cast("int").alias("label"), F.max("label").alias("highest"))
        .where(col("label") == col("highest"))
        .drop("highest")
    )


def _text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))
