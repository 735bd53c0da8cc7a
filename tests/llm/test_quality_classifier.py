from itertools import combinations

import numpy as np
import pytest

from leadline.llm.quality_classifier import (
    FactorizationMachine,
    SparseFeatures,
    TrainingConfig,
    compare_learning_rates,
    fit_quality_model,
    score_quality,
)
from tests.helpers import make_df, collect_sorted
from tests.llm.samples import EDGE_CASE_TEXTS, make_documents_df, generate_text

FEATURES = SparseFeatures(
    np.array([0, 2, 5, 1, 2, 4]),
    np.array([1.0, -0.5, 2.0, 0.3, 1.5, 1.0]),
    np.array([3, 2, 1]),
)
PARAMETERS = np.random.default_rng(1).normal(size=(4, 6))


def test_sum_of_squares_identity_matches_pairwise_sum():
    expected = []
    for entries in np.split(np.arange(6), [3, 5]):
        terms = [
            PARAMETERS[:, FEATURES.ids[entry]] * FEATURES.values[entry]
            for entry in entries
        ]
        expected.append(
            sum(term[0] for term in terms)
            + sum(a[1:] @ b[1:] for a, b in combinations(terms, 2))
        )
    assert FactorizationMachine(PARAMETERS).logits(FEATURES) == pytest.approx(expected)


def test_log_loss_gradient_matches_finite_differences():
    labels = np.array([1, 0, 1])

    def compute_log_loss(parameters):
        return np.logaddexp(
            0, (1 - 2 * labels) * FactorizationMachine(parameters).logits(FEATURES)
        ).mean()

    active_feature_ids, gradient = FactorizationMachine(PARAMETERS).gradient(
        FEATURES, labels
    )
    for (row, column), derivative in np.ndenumerate(gradient):
        perturbed = PARAMETERS.copy()
        perturbed[row, active_feature_ids[column]] += 1e-7
        assert derivative == pytest.approx(
            (compute_log_loss(perturbed) - compute_log_loss(PARAMETERS)) / 1e-7,
            abs=1e-5,
        )


def test_learns_interaction_between_words_and_metadata(spark):
    rows = [
        (doc_id, ["tabs", "spaces"][doc_id % 2], ["make", None][doc_id // 2 % 2])
        for doc_id in range(240)
    ]
    labels = [int((text == "tabs") == (kind == "make")) for _, text, kind in rows]
    docs_df = make_documents_df(spark, rows, ", kind string")
    labels_df = make_df(
        spark,
        "doc_id long, quality int",
        [*enumerate(labels[:200]), (None, 1), (200, None), (999, 0)],
    )
    config = TrainingConfig(
        max_examples=150, word_buckets=64, shards=2, factor_step=0.2
    )
    model = fit_quality_model(docs_df, labels_df, ["kind"], config)
    scores = collect_sorted(score_quality(docs_df, model, ["kind"]), "doc_id", "score")
    assert [round(score) for _, score in scores[200:]] == labels[200:]


def test_learns_single_predictive_word_among_noise(spark):
    docs_df = make_documents_df(
        spark,
        [
            (doc_id, generate_text(doc_id, 60) + " jackpot" * (doc_id % 3 == 0))
            for doc_id in range(900)
        ],
    )
    labels_df = make_df(
        spark,
        "doc_id long, quality int",
        [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(800)],
    )
    scores = collect_sorted(
        score_quality(
            docs_df.where("doc_id >= 800"), fit_quality_model(docs_df, labels_df)
        ),
        "doc_id",
        "score",
    )
    assert sum(round(score) == (doc_id % 3 > 0) for doc_id, score in scores) >= 90


def test_scores_edge_cases_and_model_is_invariant_to_partitioning_and_duplicates(spark):
    rows = [*enumerate([*EDGE_CASE_TEXTS, generate_text(1, 100_000)]), (None, "one")]
    labels_df = make_df(
        spark, "doc_id long, quality int", [(doc_id, doc_id % 2) for doc_id in range(7)]
    )
    config = TrainingConfig(word_buckets=256, mixes=1, min_steps=5)
    docs_df = make_documents_df(spark, rows)
    duplicated_df = make_documents_df(spark, rows[::-1] * 2).repartition(3)
    model = fit_quality_model(docs_df, labels_df, training=config)
    assert np.array_equal(
        model.parameters,
        fit_quality_model(duplicated_df, labels_df, training=config).parameters,
    )
    scores = collect_sorted(score_quality(duplicated_df, model), "doc_id", "score")
    assert len(scores) == 16 and all(0 <= score <= 1 for _, score in scores)
    assert dict(scores)[0] == dict(scores)[1] and dict(scores)[None] == dict(scores)[3]


@pytest.mark.parametrize(
    ("telling", "best"),
    [(True, 1.0), (False, 0.0)],
    ids=["a telling word", "labels by chance"],
)
def test_learning_rates_are_evaluated_on_held_out_examples(spark, telling, best):
    labels = np.random.default_rng(2).integers(0, 2, 200).tolist()
    texts = [
        f"only{doc_id} here{doc_id}" + " fine" * (telling and label)
        for doc_id, label in enumerate(labels)
    ]
    labels_df = make_df(spark, "doc_id long, quality int", list(enumerate(labels)))
    config = TrainingConfig(word_buckets=4096, shards=1, mixes=1)
    losses = compare_learning_rates(
        make_documents_df(spark, list(enumerate(texts))),
        labels_df,
        [],
        config,
        [0.0, 1.0],
        [0.0],
    )
    assert [candidate.weight_step for candidate in losses] == [best, 1 - best]


def test_score_is_one_half_without_training_examples(spark):
    model = fit_quality_model(
        make_documents_df(spark, []),
        make_df(spark, "doc_id long, quality int", [(1, 1)]),
    )
    assert collect_sorted(
        score_quality(make_documents_df(spark, [(1, "any")]), model), "score"
    ) == [(0.5,)]
    assert score_quality(make_documents_df(spark, []), model).count() == 0
