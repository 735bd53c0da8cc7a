import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from leadline.llm import queries, resampling
from leadline.llm.resampling import (
    NgramFeaturizer,
    kl_divergence_reduction,
    select_sampled_documents,
    resample,
)
from leadline.llm.span_checksums import SpanChecksums
from tests.helpers import make_df, sort_rows, collect_sorted
from tests.llm import plain
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    enumerate_texts,
    generate_text,
    add_conflicting_columns,
)

COLUMNS = ["doc_id", "n_features", "weight", "score", "rank"]


def reference_resample(
    docs: list[tuple], target_texts: list[str | None], percent: int
) -> list[tuple]:
    def tokenize(text: str | None) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", plain.lower_ascii(text))

    def hash_ngrams(text: str | None) -> list[int]:
        words = tokenize(text)
        ngrams = (
            words[start : start + size]
            for size in (1, 2, 3)
            for start in range(len(words) - size + 1)
        )
        return [zlib.crc32(" ".join(ngram).encode()) % 10_000 for ngram in ngrams]

    source_counts = Counter(bucket for _, text in docs for bucket in hash_ngrams(text))
    target_counts = Counter(
        bucket for text in target_texts for bucket in hash_ngrams(text)
    )
    source_total = source_counts.total() + 10_000
    target_total = target_counts.total() + 10_000
    log_ratios = {
        b: math.floor(
            1000
            * math.log(
                (target_counts[b] + 1)
                * source_total
                / ((source_counts[b] + 1) * target_total)
            )
        )
        for b in source_counts
    }
    rows = []
    for doc_id, text in docs:
        weight = sum(log_ratios[bucket] for bucket in hash_ngrams(text))
        uniform = (
            int(plain.sha256(f"42:{'' if doc_id is None else doc_id}")[:8], 16) + 0.5
        ) / 2**32
        score = weight + math.floor(-1000 * math.log(-math.log(uniform)))
        rows.append([doc_id, len(hash_ngrams(text)), weight, score, None])
    eligible = [row for row, (_, text) in zip(rows, docs) if len(tokenize(text)) >= 20]
    eligible.sort(key=lambda row: (-row[3], row[0] is None, row[0]))
    for rank, row in enumerate(eligible[: percent * len(eligible) // 100], start=1):
        row[4] = rank
    return sort_rows(rows)


def test_span_checksums_match_zlib_crc32_across_lengths():
    rng = np.random.default_rng(1)
    data = rng.integers(0, 256, 1_200_000, np.uint8)
    lengths = np.array(
        [
            *range(1, 300),
            4095,
            4096,
            4097,
            65_537,
            1_000_000,
            *rng.integers(1, 40, 20_000),
        ]
    )
    starts = rng.integers(0, len(data) - lengths)
    actual = SpanChecksums().of(data, starts, starts + lengths)
    assert actual.tolist() == [
        zlib.crc32(data[start : start + length])
        for start, length in zip(starts, lengths)
    ]


@pytest.mark.usefixtures("as_at_scale")
@pytest.mark.parametrize(
    "target",
    [[generate_text(1, 300), *EDGE_CASE_TEXTS], []],
    ids=["with a target", "without"],
)
def test_resample_matches_reference_on_edge_cases(spark, configure, target):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    rows = enumerate_texts(
        [
            *EDGE_CASE_TEXTS,
            generate_text(0, 50_000),
            f"a {'ü' * 700_000} b",
            *[generate_text(n, 15 + n) for n in range(1, 60)],
        ]
    )
    rows += [
        (None, generate_text(1, 300)),
        (-4, generate_text(1, 300)),
        (-4, generate_text(1, 300)),
    ]
    target_df = add_conflicting_columns(
        make_df(spark, "text string", [(text,) for text in target])
    )
    actual = collect_sorted(
        resample(make_documents_df(spark, rows), target_df, share=0.29), *COLUMNS
    )
    assert actual == reference_resample(rows, target, 29)


@pytest.mark.parametrize("percent", [0, 5, 90])
def test_sampling_prunes_before_sorting_and_selects_full_rows(
    spark, monkeypatch, percent
):
    sort_inputs = []
    original_with_row_number = resampling.with_row_number
    monkeypatch.setattr(
        resampling,
        "with_row_number",
        lambda *args: sort_inputs.append(args[0]) or original_with_row_number(*args),
    )
    rows = enumerate_texts(
        [None, *[generate_text(n, 15 + n % 40) for n in range(1000)]]
    )
    target_text = generate_text(1, 3000)
    docs_df = make_documents_df(spark, rows)
    ranked_df = resample(
        docs_df, make_df(spark, "text string", [(target_text,)]), share=percent / 100
    )
    expected = reference_resample(rows, [target_text], percent)
    assert collect_sorted(ranked_df, *COLUMNS) == expected
    sampled_ids = [doc_id for doc_id, *_, rank in expected if rank]
    assert sort_inputs[0].count() < len(sampled_ids) + 30
    assert collect_sorted(
        select_sampled_documents(docs_df, ranked_df)
    ) == collect_sorted(docs_df.where(docs_df["doc_id"].isin(sampled_ids)))


def test_empty_input_returns_no_rows_and_texts_without_words_have_zero_weight(spark):
    target_df = make_df(spark, "text string", [("some words",)])
    assert (
        collect_sorted(resample(make_documents_df(spark, []), target_df), *COLUMNS)
        == []
    )
    no_words_df = resample(
        make_documents_df(spark, [(1, None), (2, "...")]),
        target_df,
        share=1,
        min_words=0,
    )
    assert collect_sorted(no_words_df, "n_features", "weight", "rank") == [
        (0, 0, 1),
        (0, 0, 2),
    ]


def test_importance_sample_query_matches_reference(spark, data_root):
    folder = data_root / "sf0.01"
    docs, benchmark = (
        pq.read_table(folder / f"{name}.parquet").to_pydict()
        for name in ("documents", "benchmark")
    )
    expected = reference_resample(
        list(zip(docs["doc_id"], docs["text"])), benchmark["text"], 5
    )
    assert collect_sorted(queries.importance_sample(spark, str(folder))) == expected


def test_kl_divergence_reduction_matches_manual_calculation(spark):
    # With two buckets, "a" and "d" hash to different buckets.
    docs_df, sampled_df, target_df = (
        make_documents_df(spark, enumerate_texts(texts))
        for texts in (["a d", "d d", None], ["a d"], ["a a"])
    )
    expected = 3 / 4 * math.log((2 / 4) / (2 / 6)) + 1 / 4 * math.log((2 / 4) / (4 / 6))
    assert kl_divergence_reduction(
        docs_df, sampled_df, target_df, NgramFeaturizer(1, 2)
    ) == pytest.approx(expected)
    assert kl_divergence_reduction(*[make_documents_df(spark, [])] * 3) == 0


def test_sample_is_closer_to_held_out_target_than_unsampled_documents(spark):
    def generate_topic_text(topic: str, seed: int) -> str:
        return " ".join(
            f"{topic}{word_id}"
            for word_id in np.random.default_rng(seed).integers(0, 8, 400)
        )

    docs_df = make_documents_df(
        spark,
        enumerate_texts(
            [generate_topic_text("sea" if i % 5 else "sky", i) for i in range(300)]
        ),
    )
    target_df, held_out_df = (
        make_documents_df(
            spark,
            enumerate_texts(
                [generate_topic_text("sky", base_seed + i) for i in range(60)]
            ),
        )
        for base_seed in (1000, 2000)
    )
    sampled_df = select_sampled_documents(
        docs_df, resample(docs_df, target_df, share=0.2)
    )
    unsampled_df = docs_df.join(sampled_df, "doc_id", "left_anti")
    assert (
        kl_divergence_reduction(docs_df, sampled_df, held_out_df) > 1
        and kl_divergence_reduction(docs_df, unsampled_df, held_out_df) < 0
    )
