"""Tests that the skew-resistant operators match the plain joins and window functions they replace."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    desc_nulls_last,
    lag,
    lit,
    row_number,
    spark_partition_id,
)

from leadline.operators.joins import HOT_KEY_ROWS_SETTING, join_lookup
from leadline.operators.merging import with_merge_outcome
from leadline.operators.ordering import (
    with_previous,
    with_row_number,
    with_running_total,
)
from leadline.operators.runs import find_consecutive_runs
from tests.helpers import make_df, collect_sorted


@pytest.fixture
def skewed(spark, configure):
    """Return a DataFrame with two thirds of its rows on one key. Disable auto-broadcast and partition coalescing."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    configure(HOT_KEY_ROWS_SETTING, 10)
    rng = random.Random(5)
    keys = ["hot"] * 600 + [f"key{rng.randrange(40)}" for _ in range(300)]
    rows = [
        (key, row_id, rng.choice([None, 1, 1, 2, -5]))
        for row_id, key in enumerate(keys)
    ]
    return make_df(spark, "key string, id long, value long", rows)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, skewed, how):
    lookup_rows = [("hot", 1, 7), ("hot", 1, 8), ("hot", None, 9), ("key3", 2, 1)]
    lookup = make_df(spark, "key string, value long, found long", lookup_rows)
    join_keys = ["key", "value"]
    assert collect_sorted(
        join_lookup(skewed, lookup, join_keys, how)
    ) == collect_sorted(skewed.join(lookup, join_keys, how))


def test_salted_join_distributes_hot_key_across_partitions(skewed):
    joined = join_lookup(skewed, skewed.groupBy("key").count(), ["key"])
    partition_sizes = [
        size for _, size in collect_sorted(joined.groupBy(spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 900 and max(partition_sizes) < 300


def test_small_lookup_is_shuffled_when_broadcast_is_disabled(spark, capsys):
    joined = join_lookup(spark.range(100), spark.range(3), ["id"], may_broadcast=False)
    assert collect_sorted(joined) == [(0,), (1,), (2,)]
    joined.explain()
    assert "Broadcast" not in capsys.readouterr().out


@pytest.mark.parametrize("keys", [["key"], []])
def test_with_row_number_matches_window_row_number(skewed, keys):
    order_by = [desc_nulls_last("value"), "id"]
    expected = skewed.withColumn(
        "n", row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    assert collect_sorted(
        with_row_number(skewed, keys, order_by, "n")
    ) == collect_sorted(expected)


def test_with_running_total_matches_window_sum(skewed):
    amount = coalesce("value", lit(0))
    expected = skewed.withColumn(
        "total", F.sum(amount).over(Window.partitionBy("key").orderBy("id"))
    )
    assert collect_sorted(
        with_running_total(skewed, ["key"], ["id"], amount, "total")
    ) == collect_sorted(expected)


def test_with_previous_matches_window_lag(skewed):
    expected = skewed.withColumn(
        "before", lag("value").over(Window.partitionBy("key").orderBy("id"))
    )
    assert collect_sorted(
        with_previous(skewed, ["key"], ["id"], {"before": "value"})
    ) == collect_sorted(expected)


@pytest.mark.parametrize("slice_size", [1, 4, 1000])
def test_consecutive_runs_are_merged_across_slices(spark, slice_size):
    runs = [("a", 1, 2), ("a", 4, 4), ("a", 7, 21), ("a", 23, 24), ("a", 26, 26)]
    runs += [("b", 3, 3), ("b", 5, 6), ("b", 8, 11)]
    df = make_df(
        spark,
        "key string, n long",
        [(key, n) for key, first, last in runs for n in range(first, last + 1)],
    )
    assert collect_sorted(find_consecutive_runs(df, ["key"], "n", slice_size)) == runs


def test_merge_outcome_uses_null_safe_equality(spark):
    before = make_df(spark, "k long, v long", [(1, None), (2, None), (3, 3), (9, 9)])
    after = make_df(spark, "k long, v long", [(1, None), (2, 2), (3, None), (4, None)])
    outcomes = collect_sorted(with_merge_outcome(after, before, ["k"]), "k", "outcome")
    assert outcomes == [
        (1, "unchanged"),
        (2, "updated"),
        (3, "updated"),
        (4, "inserted"),
    ]
