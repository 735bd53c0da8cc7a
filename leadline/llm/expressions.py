"""Column expressions and DataFrame helpers for operators that run entirely in the JVM."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    regexp_extract_all,
    sequence,
    shiftright,
    transform,
    when,
    xxhash64,
)

# Maximum number of Bloom filter blocks, regardless of the number of members. Each block is a row of two longs.
BLOOM_BLOCKS = 1 << 20


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    An expression referenced directly inside a lambda would be re-evaluated for each array element.
    """
    return transform(array(value), func)[0]


def indices(count: Column) -> Column:
    """Return an array of 0 through ``count - 1``, or an empty array if ``count`` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(
        array().cast("array<int>")
    )


def extract_matches(text: Column | str, pattern: str) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def merge_spans(spans: DataFrame, keys: list[str]) -> DataFrame:
    """Merge overlapping or adjacent half-open ``[start, end)`` spans within each group of ``keys``."""
    window_spec = Window.partitionBy(*keys).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.select(*keys, "start", "end")
        .withColumn(
            "opening",
            when(prev_max_end.isNull() | (col("start") > prev_max_end), col("start")),
        )
        .withColumn("opening", F.max("opening").over(window_spec))
        .groupBy(*keys, "opening")
        .agg(F.max("end").alias("end"))
        .withColumnRenamed("opening", "start")
    )


def bloom_prefilter(df: DataFrame, members: DataFrame, key_col: str) -> DataFrame:
    """Keep the rows of ``df`` whose ``key_col`` may occur in ``members``, without shuffling ``df``.

    Uses a blocked Bloom filter of bounded size and is meant to precede an exact join. The false positive rate is
    about 5% at ten million members. Larger inputs make the filter less selective but never cause false negatives.
    """
    key_hash = xxhash64(key_col)
    block = key_hash.bitwiseAND(BLOOM_BLOCKS - 1)
    bit1, bit2, bit3 = (
        call_function(
            "shiftleft",
            lit(1).cast("long"),
            shiftright(key_hash, shift).bitwiseAND(63).cast("int"),
        )
        for shift in (32, 40, 48)
    )
    mask = bit1.bitwiseOR(bit2).bitwiseOR(bit3)
    blocks = members.groupBy(block.alias("bloom_block")).agg(
        bit_or(mask).alias("bloom_bits")
    )
    might_contain = (block == col("bloom_block")) & (
        col("bloom_bits").bitwiseAND(mask) == mask
    )
    return df.join(broadcast(blocks), might_contain, "left_semi")
