"""Single-pass audit of how corpus filters overlap and what each removes at every step of every filter order.

Five filters have 32 subsets, so each document is encoded as a 32-bit mask in which bit ``s`` is set if it passes all
filters in subset ``s``. A positional popcount over the masks gives the survivor count of each subset, from which all
per-order metrics are derived. Tasks pre-aggregate locally, so a ``part`` of any size shuffles 32 small rows per batch.
"""

import json
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    create_map,
    from_json,
    inline,
    length,
    lit,
    octet_length,
    raise_error,
    regexp_replace,
    sha2,
    sort_array,
    split,
    struct,
    unhex,
    when,
)

from leadline.cluster import materialize
from leadline.llm.expressions import bind_once
from leadline.llm.popcounts import WORD_BITS, positional_popcounts
from leadline.llm.words import WHITESPACE_CHARS
from leadline.operators.joins import join_lookup

MAX_FILTERS = 5

# A: too short, B: too few distinct words, C: too much uppercase, D: markup symbols, E: exact duplicate.
STANDARD_FILTERS = ["A", "B", "C", "D", "E"]


def evaluate_standard_filters(
    docs: DataFrame, labels: DataFrame, part_col: str = "source"
) -> DataFrame:
    """Return each row's ``part``, its ``good`` and ``toxic`` labels, and a failure flag for each standard filter.

    Words are split on ASCII whitespace. A document fails ``A`` with under 50 words, ``B`` with under 65% distinct
    words, ``C`` with over 5% uppercase A-Z, ``D`` if it contains any of ``#$%&*|``, and ``E`` if it duplicates the
    text of a document with a smaller ID in any part.

    - A null text or part is treated as an empty string. Texts are never truncated; only their SHA-256 is shuffled.
    - Null IDs sort last. Rows with the same ID and text are all counted, and ``E`` does not treat them as duplicates.
    - A document is good or toxic if any of its rows in ``labels`` has 1 for ``quality`` or ``toxic``, respectively.
    - Extra columns are ignored, and empty input yields an empty result.
    """
    text = coalesce(col("text").cast("string"), lit(""))

    def evaluate_word_filters(words: Column) -> Column:
        num_words, num_distinct = (
            F.size(items).cast("long") for items in (words, array_distinct(words))
        )
        return struct(
            (num_words < 50).alias("A"),
            (100 * num_distinct < 65 * num_words).alias("B"),
        )

    num_uppercase = octet_length(text) - octet_length(
        regexp_replace(text, "[A-Z]+", "")
    )
    flagged = materialize(
        docs.select(
            struct("doc_id", unhex(sha2(text, 256)).alias("digest")).alias("copy"),
            coalesce(col(part_col).cast("string"), lit("")).alias("part"),
            bind_once(
                array_remove(split(text, f"[{WHITESPACE_CHARS}]"), ""),
                evaluate_word_filters,
            ).alias("words"),
            (100 * num_uppercase.cast("long") > 5 * length(text).cast("long")).alias(
                "C"
            ),
            text.rlike("[#$%&*|]").alias("D"),
        )
    )
    # Join on (doc_id, digest) rather than the digest alone, so heavily duplicated texts do not skew the join.
    canonical = flagged.groupBy("copy.digest").agg(F.min("copy.doc_id").alias("doc_id"))
    canonical = canonical.select(
        struct("doc_id", "digest").alias("copy"), lit(False).alias("E")
    )
    doc_labels = labels.groupBy("doc_id").agg(
        bool_or(col("quality") == 1).alias("good"),
        bool_or(col("toxic") == 1).alias("toxic"),
    )
    with_dup_flag = join_lookup(flagged, canonical, ["copy"], "left").withColumn(
        "doc_id", col("copy.doc_id")
    )
    labelled = join_lookup(
        materialize(with_dup_flag.drop("copy")), doc_labels, ["doc_id"], "left"
    )
    filter_results = labelled.select(
        "doc_id", "part", "good", "toxic", "words.*", "C", "D", "E"
    )
    return filter_results.fillna({"good": False, "toxic": False, "E": True})


def survival_bitmask(filters: list[str]) -> Column:
    """Build a bitmask of the ``filters`` subsets a row passes. A failed filter clears every subset containing it."""
    if not 1 <= len(filters) <= MAX_FILTERS:
        raise ValueError(
            f"A word of {WORD_BITS} bits holds the subsets of 1 to {MAX_FILTERS} filters"
        )
    subsets = range(1 << len(filters))
    full_mask = lit((1 << len(subsets)) - 1).cast("long")
    truth_tables = [
        sum(1 << subset for subset in subsets if not subset >> bit & 1)
        for bit in range(len(filters))
    ]
    masks = [
        when(col(name), table).otherwise(full_mask)
        for name, table in zip(filters, truth_tables)
    ]
    return reduce(lambda acc, mask: acc.bitwiseAND(mask), masks)


def count_subset_survivors(
    filter_results: DataFrame, filters: list[str], labels: Iterable[str] = ()
) -> DataFrame:
    """Count the rows that pass each ``subset`` of ``filters``, per ``part``.

    ``survivors`` is an array holding the total count followed by the count for each of ``labels``.
    ``filters`` and ``labels`` name boolean columns, with null treated as false; a filter column is true on failure.
    Bit ``i`` of ``subset`` corresponds to ``filters[i]``. A null part is treated as an empty string.
    """
    mask = survival_bitmask(filters)
    num_subsets = 1 << len(filters)
    masks = [mask, *[when(col(label), mask).otherwise(0) for label in labels]]
    names = [f"population{i}" for i in range(len(masks))]

    def count_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = batch["part"].dictionary_encode()
            part_ids = parts.indices.to_numpy()
            order, sizes = np.argsort(part_ids, kind="stable"), np.bincount(part_ids)
            part, subset = np.divmod(
                np.arange(len(sizes) * num_subsets, dtype=np.int32), num_subsets
            )
            counts = [
                positional_popcounts(
                    batch[name].to_numpy()[order].astype(np.uint32), sizes
                )
                for name in names
            ]
            columns = [
                parts.dictionary.take(part),
                subset,
                *[table[:, :num_subsets].ravel() for table in counts],
            ]
            yield pa.record_batch(columns, ["part", "subset", *names])

    masks_df = filter_results.select(
        coalesce(col("part").cast("string"), lit("")), *masks
    ).toDF("part", *names)
    batch_counts = masks_df.mapInArrow(
        count_batches,
        ", ".join(["part string, subset int", *[f"{name} long" for name in names]]),
    )
    return batch_counts.groupBy("part", "subset").agg(
        array(*map(F.sum, names)).alias("survivors")
    )


def audit_filters(
    filter_results: DataFrame, filters: list[str], labels: Iterable[str] = ()
) -> DataFrame:
    """Return filter metrics per ``part``, ``filter_order`` and one-based ``step``, including zero counts.

    Takes the same input as ``count_subset_survivors``. The metrics for each step's ``filter`` are:

    - ``kept``: rows remaining after it.
    - ``removed``: rows it removes.
    - ``redundant``: rows that fail it but were removed by an earlier step.
    - ``unique_fails``: rows that fail it and no other filter.
    - ``<label>_lost``: removed rows with that label.
    - ``shapley``: its removals summed over all orders. Divide by the number of orders to get its Shapley value.

    Duplicate rows are all counted, and empty input yields an empty result.
    """
    labels = list(labels)
    by_subset = sort_array(collect_list(struct("subset", "survivors")))["survivors"]
    parts = (
        count_subset_survivors(filter_results, filters, labels)
        .groupBy("part")
        .agg(by_subset.alias("survivors"))
    )
    all_filters = (1 << len(filters)) - 1

    def count_removed(
        from_subset: Column | int, to_subset: Column | int, population: int = 0
    ) -> Column:
        return (
            col("survivors")[from_subset][population]
            - col("survivors")[to_subset][population]
        )

    def sum_marginal_removals(filter_bit: int) -> Column:
        subsets = [subset for subset in range(all_filters) if not subset & filter_bit]
        weights = [
            factorial(size) * factorial(len(filters) - 1 - size)
            for size in map(int.bit_count, subsets)
        ]
        return sum(
            weight * count_removed(subset, subset | filter_bit)
            for subset, weight in zip(subsets, weights)
        )

    shapley_totals = array(
        *[sum_marginal_removals(1 << i) for i in range(len(filters))]
    )
    before, filter_bit = col("before"), col("own")
    after = before + filter_bit
    steps = parts.withColumn("shares", shapley_totals).select(
        "*", inline(_steps(filters))
    )
    return steps.select(
        "part",
        "filter_order",
        "step",
        "filter",
        col("survivors")[after][0].alias("kept"),
        count_removed(before, after).alias("removed"),
        (count_removed(0, filter_bit) - count_removed(before, after)).alias(
            "redundant"
        ),
        count_removed(all_filters - filter_bit, all_filters).alias("unique_fails"),
        *[
            count_removed(before, after, i).alias(f"{label}_lost")
            for i, label in enumerate(labels, start=1)
        ],
        col("shares")[col("number")].alias("shapley"),
    )


def find_cheapest_orders(audit: DataFrame, costs: dict[str, float]) -> DataFrame:
    """Return the cheapest ``filter_order``, its ``cost`` and the ``highest_cost`` of any order for each ``part``.

    All orders keep the same rows, but each filter incurs its unit cost from ``costs`` for every row it evaluates.
    The search is exact, unlike ranking by cost per removed row, which ignores overlap between filters. Ties are broken
    lexicographically, a filter missing from ``costs`` raises an error, and an empty ``audit`` yields an empty result.
    """
    cost_map = create_map(
        *[
            lit(item)
            for name, unit_cost in costs.items()
            for item in (name, float(unit_cost))
        ]
    )
    unit_cost = coalesce(
        cost_map[col("filter")],
        raise_error(concat(lit("No cost for filter "), "filter")),
    )
    step_cost = struct(
        "step", (unit_cost * (col("kept") + col("removed"))).alias("cost")
    )
    # Sum in step order so that floating-point rounding, and therefore tie-breaking, is deterministic.
    total_cost = aggregate(
        sort_array(collect_list(step_cost))["cost"], lit(0.0), lambda acc, x: acc + x
    )
    order_costs = audit.groupBy("part", "filter_order").agg(total_cost.alias("cost"))
    min_max = F.min(struct("cost", "filter_order")).alias("best"), F.max("cost").alias(
        "highest_cost"
    )
    return (
        order_costs.groupBy("part")
        .agg(*min_max)
        .select("part", "best.filter_order", "best.cost", "highest_cost")
    )


def _steps(filters: list[str]) -> Column:
    """Build a literal array of every step of every filter order.

    ``before`` is the bitmask of the preceding filters, and ``own`` is the bit of the step's filter.
    """
    steps = [
        {
            "filter_order": [filters[i] for i in order],
            "step": position + 1,
            "filter": filters[filter_idx],
            "number": filter_idx,
            "own": 1 << filter_idx,
            "before": sum(1 << i for i in order[:position]),
        }
        for order in permutations(range(len(filters)))
        for position, filter_idx in enumerate(order)
    ]
    fields = "filter_order: array<string>, step: int, filter: string, number: int, own: int, before: int"
    return from_json(lit(json.dumps(steps)), f"array<struct<{fields}>>")
