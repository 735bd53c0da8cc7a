"""Tests for risk-controlled quality rules. The low-quality texts are deliberately corrupted."""

import random
from math import comb

import pytest

from leadline.llm.binomial import binomial_cdf, clopper_pearson_upper_bound
from leadline.llm.quality_rules import (
    QualityPolicy,
    QualityRule,
    apply_cutoffs,
    calibrate_cutoffs,
    drop_low_quality,
    evaluate_quality,
)
from tests.helpers import make_df, sort_rows, collect_sorted
from tests.llm import plain
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    add_conflicting_columns,
)

SINGLE_RULE_POLICY = QualityPolicy(
    rules=[QualityRule("noise", "noise", "size", lenient=1.0, strict=0.5)],
    max_false_rejection=0.1,
    levels=40,
)


def make_labels_df(spark, rows):
    return add_conflicting_columns(make_df(spark, "doc_id long, quality int", rows))


def make_measurements_df(spark, rows):
    """Build a measurements DataFrame from (stratum, noise) pairs."""
    values = [
        (doc_id, doc_id, [stratum], noise, 1, False)
        for doc_id, (stratum, noise) in enumerate(rows)
    ]
    schema = "doc_id long, doc_key long, stratum array<string>, noise double, size long, base_failed boolean"
    return make_df(spark, schema, values)


@pytest.mark.parametrize("rate", [0.01, 0.3, 0.9])
def test_binomial_cdf_matches_exact_sum(rate):
    for events in range(41):
        expected = sum(
            comb(40, k) * rate**k * (1 - rate) ** (40 - k) for k in range(events + 1)
        )
        assert binomial_cdf(events, 40, rate) == pytest.approx(expected, rel=1e-9)


def test_clopper_pearson_upper_bounds():
    assert clopper_pearson_upper_bound(0, 59, 0.05) == pytest.approx(
        1 - 0.05 ** (1 / 59)
    )
    assert clopper_pearson_upper_bound(5, 20, 0.025) == pytest.approx(0.49105, abs=1e-5)
    assert clopper_pearson_upper_bound(10**7, 10**9, 0.05) == pytest.approx(
        0.01, rel=1e-3
    )
    assert (
        clopper_pearson_upper_bound(0, 0, 0.05)
        == clopper_pearson_upper_bound(3, 3, 0.05)
        == 1
    )


def test_false_rejection_bound_holds_in_all_strata_when_bad_documents_favor_stricter_cutoffs(
    spark,
):
    """Noise in good documents is uniform, so a cutoff's true false rejection rate is one minus the cutoff."""
    rng = random.Random(3)
    good_rows = [
        (f"s{stratum}", rng.random()) for stratum in range(30) for _ in range(300)
    ] + [("tiny", 0.1)] * 50
    bad_rows = [(stratum, rng.uniform(0.7, 1)) for stratum, _ in good_rows]
    labels_df = make_labels_df(
        spark, list(enumerate([1] * len(good_rows) + [0] * len(bad_rows)))
    )
    cutoffs_by_stratum = {
        row.stratum[0]: row
        for row in calibrate_cutoffs(
            make_measurements_df(spark, good_rows + bad_rows),
            labels_df,
            SINGLE_RULE_POLICY,
        ).collect()
    }

    # Fifty documents would be enough for a single stratum, but not after Bonferroni correction across 31 strata.
    assert (
        clopper_pearson_upper_bound(0, 50, 0.05) < 0.1
        and cutoffs_by_stratum.pop("tiny").level == 0
    )
    for row in cutoffs_by_stratum.values():
        assert 0 < 1 - row.cutoffs.noise <= 0.1
        assert row.false_rejection_bound == pytest.approx(
            clopper_pearson_upper_bound(row.good_rejected, 300, 0.05 / 31)
        )


def test_keeps_rows_at_cutoff_and_in_unknown_strata(spark):
    schema = "stratum array<string>, level int, false_rejection_bound double, cutoffs struct<noise: double>"
    cutoffs_df = make_df(spark, schema, [(["a"], 3, 0.01, {"noise": 0.5})])
    evaluated_df = apply_cutoffs(
        make_measurements_df(spark, [("a", 0.5), ("a", 0.51), ("b", 9.0)]),
        cutoffs_df,
        SINGLE_RULE_POLICY,
    )
    assert collect_sorted(evaluated_df, "doc_id", "kept", "failed_rules") == [
        (0, True, []),
        (1, False, ["noise"]),
        (2, True, []),
    ]


@pytest.mark.usefixtures("as_at_scale")
def test_drops_unlabeled_low_quality_documents_and_keeps_good_ones(spark):
    good_texts = [generate_text(seed, 80) for seed in range(200)]
    bad_texts = [
        text.replace(" ", separator)
        for separator in ("# ", "### ")
        for text in good_texts[:20]
    ] + [good_texts[0].upper()]
    docs_df = make_documents_df(
        spark,
        [(doc_id, text, None) for doc_id, text in enumerate(good_texts + bad_texts)],
        ", lang string",
    )
    labels = [(doc_id, int(doc_id < 200)) for doc_id in range(100, 220)]
    labels += [(None, 1), (0, None), (1, 7), (230, 0), (230, 1), labels[0]]
    assert (
        collect_sorted(drop_low_quality(docs_df, make_labels_df(spark, labels)))
        == collect_sorted(docs_df)[:200]
    )


def test_statistics_and_base_rules_on_unlabeled_edge_cases(spark):
    distinct_words = [f"w{i}" for i in range(100)]
    texts = [
        *EDGE_CASE_TEXTS,
        "a\na\n a\n\n\n \n \na\r\na",
        "x x x x",
        "x x x",
        generate_text(1, 200_000),
    ]
    texts += [
        " ".join(words)
        for words in (
            distinct_words[:49],
            distinct_words[:50],
            distinct_words[:75] + distinct_words[:25],
        )
    ]
    texts += [" ".join(distinct_words[:74] + distinct_words[:26])]
    rows = [*enumerate(texts), (None, "x x x"), (3, "one")]
    evaluated_df = evaluate_quality(
        make_documents_df(spark, [(*row, "en") for row in rows], ", lang string"),
        make_labels_df(spark, []),
    )
    actual = collect_sorted(
        evaluated_df,
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "kept",
    )
    assert [row[:-1] for row in actual] == sort_rows(
        (doc_id, *plain.compute_base_statistics(text)) for doc_id, text in rows
    )
    assert [row[0] for row in actual if row[-1]] == [9, 11, 12]


def test_empty_input_returns_no_rows(spark):
    assert (
        evaluate_quality(
            make_documents_df(spark, [], ", lang string"),
            make_labels_df(spark, [(1, 1)]),
        ).count()
        == 0
    )
