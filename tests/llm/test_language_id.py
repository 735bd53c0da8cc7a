import random
import string
import time
from collections import Counter
from math import log, prod

import numpy as np
import pytest

from leadline.llm.language_id import fit_language_model, identify_language
from leadline.llm.queries import SENTENCEPIECE_MODEL_FILE
from leadline.llm.segmentations import Lattice, Vocabulary
from leadline.llm.vocabularies import read_pieces, resolve_vocabulary_path
from tests.helpers import collect_sorted
from tests.llm.samples import make_documents_df, enumerate_texts

EXAMPLES = [
    (
        1,
        "the weather is fine and the children are walking through the town with their friends",
        "en",
    ),
    (
        2,
        "das Wetter ist schön und die Kinder gehen mit ihren Freunden durch die Stadt",
        "de",
    ),
    (None, "погода хорошая и дети гуляют по городу со своими друзьями", "ru"),
    (4, "the the the", None),
    (5, None, "en"),
    (6, "123 ...", "xx"),
]


def fit(spark, rows, **options):
    return fit_language_model(
        make_documents_df(spark, rows, ", lang string"),
        resolve_vocabulary_path(SENTENCEPIECE_MODEL_FILE),
        **options,
    )


@pytest.mark.parametrize("chunk_bytes", [1, 7, 256])
def test_forward_backward_matches_brute_force_enumeration(monkeypatch, chunk_bytes):
    monkeypatch.setattr("leadline.llm.segmentations.CHUNK_BYTES", chunk_bytes)
    vocabulary = Vocabulary(
        [b" a", b"ab", b"ba", b"aba", b" abab", b"bb", "é".encode(), b"a b"]
    )
    rng = random.Random(1)
    piece_probs = {piece: rng.uniform(0.01, 0.3) for piece in vocabulary.pieces}
    words = ["".join(rng.choices("aabbcé", k=rng.randint(1, 9))) for _ in range(60)] + [
        "ab" * 8,
        "b" * 17,
    ]

    def enumerate_segmentations(data):
        prefixes = [
            data[:end] for end in range(1, len(data) + 1) if data[:end] in piece_probs
        ]
        return (
            [
                [prefix, *rest]
                for prefix in prefixes
                for rest in enumerate_segmentations(data[len(prefix) :])
            ]
            if data
            else [[]]
        )

    log_likelihoods, expected_counts = [], Counter()
    for word in words:
        scored_paths = [
            (path, prod(map(piece_probs.get, path)))
            for path in enumerate_segmentations(f" {word}".encode())
        ]
        total_prob = sum(prob for _, prob in scored_paths)
        log_likelihoods.append(log(total_prob))
        for path, prob in scored_paths:
            for piece in path:
                expected_counts[piece] += prob / total_prob

    lattice = Lattice(vocabulary, words)
    weights = np.log(list(piece_probs.values()))[lattice.pieces]
    assert lattice.log_likelihoods(weights) == pytest.approx(log_likelihoods)
    actual_counts = np.bincount(
        lattice.pieces, lattice.posteriors(weights), len(piece_probs)
    )
    assert actual_counts == pytest.approx(
        [expected_counts[piece] for piece in vocabulary.pieces]
    )


def test_classifies_unseen_edge_case_and_very_long_texts(spark):
    model = fit(spark, EXAMPLES + EXAMPLES[:1])
    assert model.languages == ["de", "en", "ru"]
    assert np.exp(model.log_probabilities(*model.blocks)).sum(axis=1) == pytest.approx(
        1
    )
    expected = {
        "THEIR TOWN IS FINE!": "en",
        "die Stadt ist schön": "de",
        "дети и погода": "ru",
        "the town " * 1000 + "die Kinder " * 150_000: "de",
        "погода" * 5000: "ru",
        **dict.fromkeys([None, "", " \n", "12 ½ — \U0001f680"], "und"),
    }
    docs_df = make_documents_df(
        spark, [*enumerate_texts(list(expected)), (None, "und die"), (None, "und die")]
    )
    actual = collect_sorted(
        identify_language(docs_df, model), "doc_id", "language", "score"
    )
    assert [language for _, language, _ in actual] == ["de", "de", *expected.values()]
    assert all(
        score == 0 if language == "und" else 0.5 < score <= 1
        for _, language, score in actual
    )
    assert identify_language(make_documents_df(spark, []), model).count() == 0


def test_ties_are_broken_alphabetically(spark):
    model = fit(spark, [(1, "same", "b"), (2, "same", "a")], iterations=1)
    assert collect_sorted(
        identify_language(make_documents_df(spark, [(1, "same")]), model),
        "language",
        "score",
    ) == [("a", 0.5)]


def test_language_is_undetermined_without_training_examples(spark):
    actual_df = identify_language(
        make_documents_df(spark, [(1, "text")]), fit(spark, [])
    )
    assert collect_sorted(actual_df, "language", "score") == [("und", 0.0)]


def test_scores_are_independent_of_block_size(spark):
    docs_df = make_documents_df(
        spark, [(1, "in"), (1, "in"), (2, "die the"), (3, "и"), (4, None)]
    )
    models = (fit(spark, EXAMPLES, iterations=2, block_size=size) for size in (1, 3))
    multi_block, single_block = (
        collect_sorted(identify_language(docs_df, model), "doc_id", "language", "score")
        for model in models
    )
    assert (
        multi_block == [pytest.approx(row) for row in single_block]
        and len(multi_block) == 5
    )


def test_learns_300_languages(spark):
    rng = random.Random(2)
    texts = [
        " ".join("".join(rng.choices(string.ascii_lowercase, k=6)) for _ in range(9))
        for _ in range(300)
    ]
    model = fit(
        spark,
        [(doc_id, text, f"{doc_id}") for doc_id, text in enumerate(texts)],
        iterations=1,
    )
    actual = collect_sorted(
        identify_language(make_documents_df(spark, enumerate_texts(texts)), model),
        "doc_id",
        "language",
    )
    assert actual == [(doc_id, f"{doc_id}") for doc_id in range(300)]


def test_one_megabyte_word_runtime_is_comparable_to_short_words():
    vocabulary = Vocabulary(
        read_pieces(resolve_vocabulary_path(SENTENCEPIECE_MODEL_FILE))
    )

    def measure_cpu_time(words: list[str]) -> float:
        start = time.process_time()
        lattice = Lattice(vocabulary, words)
        lattice.log_likelihoods(np.full(len(lattice.pieces), -9.0))
        return time.process_time() - start

    assert measure_cpu_time(["a" * 1_000_000]) < 6 * measure_cpu_time(
        ["a" * 99] * 10_000
    )
