"""Join helpers that salt hot keys to reduce skew and avoid shuffling large tables."""

import json
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    explode,
    from_json,
    greatest,
    lit,
    map_from_entries,
    pmod,
    sequence,
    shiftrightunsigned,
    spark_partition_id,
    try_element_at,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from leadline.cluster import (
    get_broadcast_threshold,
    estimate_size_bytes,
    fits_broadcast,
    get_target_parallelism,
)

HOT_KEY_ROWS_SETTING = "spark.leadline.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 10_000

# Each salt bucket holds 1/SALTS_PER_TASK of the average rows per task, so buckets distribute evenly across tasks.
SALTS_PER_TASK = 4

# Lookups with at most this many keys can be inlined in the query plan as a literal.
MAX_LISTED_KEYS = 256

# The Bloom filter uses one 64-bit word per this many bytes of stored keys, or about six commit hashes.
BYTES_PER_FILTER_WORD = 128
MAX_FILTER_WORDS = 1 << 20

# Above this key set size, even the largest Bloom filter has too many false positives.
MAX_FILTERED_BYTES = 4 * BYTES_PER_FILTER_WORD * MAX_FILTER_WORDS


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    how: str = "inner",
    may_broadcast: bool = True,
) -> DataFrame:
    """Join ``df`` to a ``lookup`` with few rows per key; ``how`` must be inner or a left join type.

    Neither side has to be small. If Spark can broadcast one within the session's threshold, this is a plain join.
    Otherwise the keys are counted first and hot keys are salted, because adaptive query execution does not split a
    skewed partition when the other side is an aggregation, as lookups are. Either way, each side appears in the plan
    once. If ``may_broadcast`` is false, both sides are shuffled regardless of size.
    """
    is_broadcast = may_broadcast and (
        fits_broadcast(lookup) or (how == "inner" and fits_broadcast(df))
    )
    hot_salt_count = None if is_broadcast else _hot_key_salt_count(df, keys)
    if hot_salt_count is None:
        return df.join(
            lookup if may_broadcast else disable_broadcast(lookup), keys, how
        )
    salt_count = coalesce("_salts", lit(1))
    row_salt = when(salt_count > 1, pmod(_spread(df, keys), salt_count)).otherwise(0)
    all_salts = explode(sequence(lit(0), salt_count - 1))
    key_hash = xxhash64(
        *[col(name).cast(df.schema.toNullable()[name].dataType) for name in keys]
    )
    left, right = (
        side.withColumn("_key", key_hash)
        .withColumn("_salts", hot_salt_count)
        .select(*side.columns, salt.alias("_salt"))
        for side, salt in [(df, row_salt), (lookup, all_salts)]
    )
    return left.join(
        right if may_broadcast else disable_broadcast(right), [*keys, "_salt"], how
    ).drop("_salt")


def with_lookup_value(
    df: DataFrame, lookup: DataFrame, key: str, name: str
) -> DataFrame:
    """Add the string or numeric column ``name`` from a materialized ``lookup`` unique on ``key``; null if unmatched.

    Even a tiny broadcast allocates a full memory page in every job, so small lookups are inlined instead of joined.
    """
    lookup = lookup.select(key, name).dropna()
    if len(lookup_rows := lookup.take(MAX_LISTED_KEYS + 1)) > MAX_LISTED_KEYS:
        return join_lookup(df, lookup, [key], "left").select(*df.columns, name)
    return df.withColumn(name, _lookup_literal(lookup_rows, lookup.schema, col(key)))


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join, for multi-step jobs whose broadcasts fit in memory individually but accumulate."""
    return df.hint("merge")


def prefilter_by_keys(
    table: DataFrame, wanted: DataFrame, keys: list[str]
) -> DataFrame:
    """Return a superset of the ``table`` rows matching ``wanted``. A small key set filters without a shuffle."""
    wanted = wanted.select(*keys)
    if fits_broadcast(table):
        return table
    return (
        table.join(wanted, keys, "left_semi")
        if fits_broadcast(wanted)
        else _apply_bloom_filter(table, wanted, keys)
    )


def with_keys(table: DataFrame, wanted: DataFrame, keys: list[str]) -> DataFrame:
    """Semi join ``table`` to ``wanted``, dropping most unmatched rows of the larger side before the shuffle."""
    wanted = wanted.select(*keys)
    if not fits_broadcast(wanted):
        table, wanted = _apply_bloom_filter(table, wanted, keys), prefilter_by_keys(
            wanted, table, keys
        )
    return table.join(wanted.distinct(), keys, "left_semi")


def without_keys(table: DataFrame, unwanted: DataFrame, keys: list[str]) -> DataFrame:
    """Anti join ``table`` to ``unwanted``. If ``table`` is much larger, most of its rows bypass the shuffle."""
    if (bloom := _build_bloom_filter(table, unwanted.select(*keys), keys)) is None:
        return table.join(unwanted, keys, "left_anti")
    possible_matches, non_matches = (
        table.join(*bloom, how) for how in ("left_semi", "left_anti")
    )
    return possible_matches.join(unwanted, keys, "left_anti").unionByName(non_matches)


def _apply_bloom_filter(
    table: DataFrame, wanted: DataFrame, keys: list[str]
) -> DataFrame:
    bloom = _build_bloom_filter(table, wanted, keys)
    return table if bloom is None else table.join(*bloom, "left_semi")


def _build_bloom_filter(
    table: DataFrame, wanted: DataFrame, keys: list[str]
) -> tuple[DataFrame, Column] | None:
    """Return the words of a Bloom filter over the ``wanted`` keys and the join condition for probing it from ``table``.

    Return None if broadcasts are disabled, or if the keys are small enough to broadcast, exceed ``MAX_FILTERED_BYTES``
    or are more than half the size of ``table``.
    """
    size = estimate_size_bytes(wanted)
    if not 0 <= get_broadcast_threshold(
        table.sparkSession
    ) < size <= MAX_FILTERED_BYTES or 2 * size > estimate_size_bytes(table):
        return None
    key_hash = xxhash64(
        *[col(name).cast(table.schema.toNullable()[name].dataType) for name in keys]
    )
    word_index = pmod(
        key_hash, lit(min(MAX_FILTER_WORDS, 1 + size // BYTES_PER_FILTER_WORD))
    )
    one = lit(1).cast("long")
    bit_positions = [
        shiftrightunsigned(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (46, 52, 58)
    ]
    mask = reduce(
        lambda acc, bit: acc.bitwiseOR(bit),
        [call_function("shiftleft", one, pos) for pos in bit_positions],
    )
    words = wanted.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    return broadcast(words), (word_index == col("_word")) & (
        mask.bitwiseAND(col("_bits")) == mask
    )


def _hot_key_salt_count(df: DataFrame, keys: list[str]) -> Column | None:
    """Return an expression mapping the hash ``_key`` of each hot key to its salt count, or None if no key is hot.

    A key is hot if its rows exceed one salt bucket. Buckets hold at least a fixed fraction of all rows, so there are
    fewer hot keys than ``SALTS_PER_TASK`` times the number of tasks.
    """
    spark = df.sparkSession
    counts = df.groupBy(xxhash64(*keys).alias("_key")).count()
    target_rows = counts.agg(F.sum("count")).scalar() / (
        SALTS_PER_TASK * get_target_parallelism(spark)
    )
    rows_per_salt = greatest(
        target_rows,
        lit(int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))),
    )
    hot_keys = counts.select(
        "_key", ceil(col("count") / rows_per_salt).alias("_salts")
    ).where("_salts > 1")
    if not (hot_key_rows := hot_keys.collect()):
        return None
    return _lookup_literal(hot_key_rows, hot_keys.schema, col("_key"))


def _lookup_literal(pairs: list[Row], schema: StructType, key: Column) -> Column:
    """Look up ``key`` in a literal map of ``pairs``; null if absent. Map lookups are linear, so check a set first."""
    entries = from_json(
        lit(json.dumps([pair.asDict() for pair in pairs])), ArrayType(schema)
    )
    return when(
        key.isin([map_key for map_key, _ in pairs]),
        try_element_at(map_from_entries(entries), key),
    )


def _spread(df: DataFrame, keys: list[str]) -> Column:
    """Return a hash for salting that varies among rows with the same key and is stable across task retries.

    It uses only the partition ID and one non-key column, so column pruning still applies to the rest.
    """
    scalar_columns = [
        name for name, dtype in df.dtypes if name not in keys and "<" not in dtype
    ]
    return xxhash64(spark_partition_id(), *scalar_columns[:1])
