import random
import time

import pytest

from leadline.llm.decontamination import (
    measure_contamination,
    drop_contaminated,
    find_contaminated_spans,
)
from tests.helpers import make_df, sort_rows, collect_sorted, count_rows_read
from tests.llm import plain
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    enumerate_texts,
    generate_text,
    add_conflicting_columns,
)

BENCHMARK_TEXT = "one two three four five six seven eight nine ten eleven twelve"


def make_items_df(spark, rows):
    return add_conflicting_columns(make_df(spark, "item_id long, text string", rows))


def assert_matches_reference(spark, docs, items, window=10, gram=5):
    actual_df = measure_contamination(
        make_documents_df(spark, docs), make_items_df(spark, items), window, gram
    )
    expected = sort_rows(
        (*row, row[2] > 0) for row in plain.compute_contamination(docs, items, window)
    )
    assert (
        collect_sorted(
            actual_df, "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
        )
        == expected
    )
    return expected


@pytest.mark.usefixtures("as_at_scale")
@pytest.mark.parametrize(
    ("window", "gram", "shortest"), [(10, 5, 10), (10, 5, 3), (7, 2, 5), (6, 6, 6)]
)
def test_finds_all_shared_windows_with_many_ties(spark, window, gram, shortest):
    rng = random.Random(window + shortest)
    docs = enumerate_texts(
        [" ".join(rng.choices("aab", k=rng.randrange(60))) for _ in range(150)]
    )
    items = enumerate_texts(
        [" ".join(rng.choices("ab", k=length)) for length in range(shortest, 19)]
    )
    expected = assert_matches_reference(spark, docs, items, window, gram)
    assert any(0 < n_hit < n_words for _, n_words, n_hit, *_ in expected)


def test_edge_cases_and_very_long_text_match_reference(spark):
    docs = enumerate_texts(
        [
            *EDGE_CASE_TEXTS,
            BENCHMARK_TEXT.upper().replace(" ", "_\n"),
            BENCHMARK_TEXT.replace("ten", "10"),
            "größe été",
        ]
    )
    docs += [
        (20, f"{generate_text(1, 150_000)} {BENCHMARK_TEXT}"),
        (None, BENCHMARK_TEXT),
        (None, "clean"),
        (21, BENCHMARK_TEXT),
        (21, BENCHMARK_TEXT),
        (21, "other"),
    ]
    items = [
        (1, BENCHMARK_TEXT),
        (1, BENCHMARK_TEXT),
        (10, BENCHMARK_TEXT),
        (2, "Größe, ÉTÉ!"),
        (3, None),
        (4, "?!"),
        (None, "clean"),
    ]
    assert_matches_reference(spark, docs, items)


def test_long_document_runtime_is_comparable_to_same_text_in_short_documents(spark):
    def measure_runtime(texts: list[str]) -> float:
        start = time.monotonic()
        assert (
            find_contaminated_spans(
                make_documents_df(
                    spark, enumerate_texts([*texts, BENCHMARK_TEXT])
                ).coalesce(1),
                items_df,
            ).count()
            == 1
        )
        return time.monotonic() - start

    items_df = make_items_df(spark, [(1, BENCHMARK_TEXT)])
    texts = [generate_text(seed, 2000) for seed in range(300)]
    baseline_seconds = measure_runtime(texts)
    assert measure_runtime([" ".join(texts)]) < 5 * baseline_seconds


def test_shared_template_does_not_cause_join_explosion(spark, tmp_path):
    items = enumerate_texts([f"{BENCHMARK_TEXT} question {i}" for i in range(400)])
    docs = enumerate_texts(
        [f"page {i} {BENCHMARK_TEXT}" for i in range(500)]
        + [f"{BENCHMARK_TEXT} question 7", "clean"]
    )
    rows_read = count_rows_read(
        spark, lambda: assert_matches_reference(spark, docs, items), tmp_path / "log"
    )
    assert rows_read < len(docs) * len(items) / 4


def test_extends_matches_to_full_spans_and_drops_contaminated_documents(spark):
    docs_df = make_documents_df(
        spark,
        [
            (1, f"a b {BENCHMARK_TEXT} c {BENCHMARK_TEXT.removeprefix('one ')}"),
            (2, BENCHMARK_TEXT[:44]),
            (3, None),
        ],
    )
    items_df = make_items_df(spark, [(9, BENCHMARK_TEXT)])
    assert collect_sorted(
        find_contaminated_spans(docs_df, items_df), "doc_id", "item_id", "start", "end"
    ) == [(1, 9, 2, 14), (1, 9, 15, 26)]
    assert (
        collect_sorted(drop_contaminated(docs_df, items_df))
        == collect_sorted(docs_df)[1:]
    )


@pytest.mark.parametrize(
    ("docs", "items"), [([], [(1, BENCHMARK_TEXT)]), ([(1, BENCHMARK_TEXT)], [])]
)
def test_empty_tables(spark, docs, items):
    assert_matches_reference(spark, docs, items)
