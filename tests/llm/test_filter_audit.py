import re
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from leadline.llm import queries, queries_sql
from leadline.llm.filter_audit import (
    STANDARD_FILTERS,
    audit_filters,
    find_cheapest_orders,
    evaluate_standard_filters,
)
from leadline.llm.popcounts import positional_popcounts
from tests.helpers import make_df, collect_sorted
from tests.llm import plain
from tests.llm.samples import EDGE_CASE_TEXTS, make_documents_df, generate_text
from tests.sql_check import assert_same_result

LABELS_SCHEMA = "doc_id long, quality int, toxic int"


def audit_all_filter_orders(docs: list[tuple], labels: list[tuple]) -> list[tuple]:
    good_ids, toxic_ids = (
        {row[0] for row in labels if row[column] == 1} - {None} for column in (1, 2)
    )
    normalized_docs = [
        (float("inf") if doc_id is None else doc_id, text or "", part or "")
        for doc_id, text, part in docs
    ]

    def get_failed_filters(doc_id: float, text: str) -> set[str]:
        words = plain.words_of(text)
        failure_flags = [
            len(words) < 50,
            100 * len(set(words)) < 65 * len(words),
            100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            re.search("[#$%&*|]", text),
            any(
                other_id < doc_id and other_text == text
                for other_id, other_text, _ in normalized_docs
            ),
        ]
        return {name for name, failed in zip("ABCDE", failure_flags) if failed}

    rows, shapley_totals = [], Counter()
    for part in {part for _, _, part in normalized_docs}:
        part_docs = [
            (doc_id, get_failed_filters(doc_id, text))
            for doc_id, text, doc_part in normalized_docs
            if doc_part == part
        ]
        for order in permutations("ABCDE"):
            remaining = part_docs
            for step, name in enumerate(order, start=1):
                removed = [doc_id for doc_id, failures in remaining if name in failures]
                remaining = [
                    (doc_id, failures)
                    for doc_id, failures in remaining
                    if name not in failures
                ]
                failure_sets = [
                    failures for _, failures in part_docs if name in failures
                ]
                counts = (
                    len(remaining),
                    len(removed),
                    len(failure_sets) - len(removed),
                    failure_sets.count({name}),
                )
                removed_by_label = [
                    sum(doc_id in labeled_ids for doc_id in removed)
                    for labeled_ids in (good_ids, toxic_ids)
                ]
                rows.append((part, list(order), step, name, *counts, *removed_by_label))
                shapley_totals[part, name] += len(removed)
    return sorted((*row, shapley_totals[row[0], row[3]]) for row in rows)


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(
            st.integers(0, 2**32 - 1) | st.just(2**32 - 1), min_size=1, max_size=90
        ),
        min_size=1,
    )
)
def test_carry_save_popcounts_match_naive_bit_counts(groups):
    actual = positional_popcounts(
        np.array(sum(groups, []), np.uint32), np.array(list(map(len, groups)))
    )
    assert actual.tolist() == [
        [sum(word >> bit & 1 for word in group) for bit in range(32)]
        for group in groups
    ]


@pytest.mark.usefixtures("as_at_scale")
def test_audit_matches_brute_force_on_edge_cases(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    boundary_texts = [" ".join(map(str, range(count))) for count in (49, 50)] + [
        "A" + "é" * 19,
        "A" + "é" * 18,
    ]
    boundary_texts += [
        " ".join(str(i % num_distinct) for i in range(100)) for num_distinct in (64, 65)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *boundary_texts,
        generate_text(1, 100_000),
        generate_text(2, 60).upper(),
        f"{generate_text(3, 60)} |",
        generate_text(4, 60),
    ]
    docs = [
        (doc_id, text, ["web", None, "", "books"][doc_id % 7 % 4])
        for doc_id, text in enumerate(texts * 3)
    ]
    docs += [
        docs[15],
        docs[15],
        (None, generate_text(4, 60), "web"),
        *[(None, generate_text(5, 60), "alone")] * 5,
    ]
    labels = [
        (doc_id, doc_id % 2, [0, 1, None][doc_id % 3]) for doc_id in range(30)
    ] + [(4, 1, 1), (None, 1, 1)]
    filter_flags_df = evaluate_standard_filters(
        make_documents_df(spark, docs, ", source string"),
        make_df(spark, LABELS_SCHEMA, labels),
    )
    actual = collect_sorted(
        audit_filters(filter_flags_df, STANDARD_FILTERS, ["good", "toxic"])
    )
    assert actual == audit_all_filter_orders(docs, labels)


def test_audit_supports_custom_filters(spark):
    filter_flags_df = make_df(
        spark,
        "part string, spam boolean, short boolean",
        [(None, True, True), (None, None, True)],
    )
    assert collect_sorted(
        audit_filters(filter_flags_df, ["spam", "short"]).drop("part", "filter_order")
    ) == [
        (1, "short", 0, 2, 0, 1, 3),
        (1, "spam", 1, 1, 0, 0, 1),
        (2, "short", 0, 1, 1, 1, 3),
        (2, "spam", 0, 0, 1, 0, 1),
    ]


def test_empty_input_returns_no_rows(spark):
    filter_flags_df = evaluate_standard_filters(
        make_documents_df(spark, [], ", source string"),
        make_df(spark, LABELS_SCHEMA, []),
    )
    assert (
        collect_sorted(
            audit_filters(filter_flags_df, STANDARD_FILTERS), "part", "shapley"
        )
        == []
    )


def test_query_matches_reference_sql(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    assert_same_result(
        queries.filter_interactions(spark, data_dir),
        queries_sql.FILTER_INTERACTIONS,
        data_dir,
    )


def test_cheapest_order_matches_brute_force(spark):
    rng = np.random.default_rng(2)
    costs = {"a": 1, "b": 2.5, "c": 1, "d": 8}
    failure_rates = dict(zip("xy", rng.random((2, 4))))
    rows = [
        (part, *(rng.random(4) < failure_rates[part]).tolist()) for part in "xy" * 80
    ]
    rows.append(("clean", False, None, False, False))

    def compute_cost(part: str, order: tuple[str, ...]) -> float:
        remaining, total = [
            dict(zip(costs, row[1:])) for row in rows if row[0] == part
        ], 0
        for name in order:
            total, remaining = total + costs[name] * len(remaining), [
                failures for failures in remaining if not failures[name]
            ]
        return total

    expected = []
    for part in ("clean", "x", "y"):
        (min_cost, best_order), *_, (max_cost, _) = sorted(
            (compute_cost(part, order), order) for order in permutations(costs)
        )
        expected.append((part, list(best_order), min_cost, max_cost))
    audit_df = audit_filters(
        make_df(spark, "part string, a boolean, b boolean, c boolean, d boolean", rows),
        list(costs),
    )
    assert (
        collect_sorted(find_cheapest_orders(audit_df, costs)) == expected
        and find_cheapest_orders(audit_df.limit(0), costs).isEmpty()
    )
    with pytest.raises(PySparkException, match="No cost for filter d"):
        find_cheapest_orders(audit_df, dict.fromkeys("abc", 1)).collect()
