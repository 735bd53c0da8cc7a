"""Sample documents similar to a target corpus by importance resampling on hashed n-grams (Xie et al., NeurIPS 2023).

Word n-grams are hashed into buckets with CRC-32. Each bucket gets the log ratio of its frequency in the target to its
frequency in the corpus, and a document's weight is the sum of its n-grams' log ratios. Taking the top k weights after
adding Gumbel noise samples without replacement in proportion to importance. Logarithms are stored as fixed-point
integers (thousandths), so sums are order-independent. The text is scanned twice and never shuffled. The sample cutoff
comes from a histogram of the scores, so rows below the cutoff are never sorted.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    conv,
    desc,
    floor,
    lit,
    ln,
    log2,
    make_valid_utf8,
    monotonically_increasing_id,
    sha2,
    signum,
    substring,
    when,
)

from leadline.cluster import materialize, run_concurrently
from leadline.llm.batches import iter_chunks, map_texts, sizes_to_offsets
from leadline.llm.documents import doc_sort_key, select_keyed_rows, select_keyed_texts
from leadline.llm.span_checksums import SpanChecksums
from leadline.operators.joins import join_lookup
from leadline.operators.ordering import with_row_number

# Scale factor for storing logarithms as fixed-point integers.
FIXED_POINT_SCALE = 1000

# Score histogram resolution in bands per power of two. The full 64-bit range spans about 8,000 bands.
BANDS_PER_DOUBLING = 64

SPACE = ord(" ")

# Lowercases A-Z and replaces non-alphanumeric ASCII characters with a space.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else SPACE for byte in range(256)
).lower()


@dataclass(frozen=True)
class NgramFeaturizer:
    """Hashes all space-joined n-grams of up to ``max_words`` words into ``buckets`` buckets."""

    max_words: int = 3
    buckets: int = 10_000

    def of(
        self, texts: pa.Array, checksums: SpanChecksums
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each n from 1 to ``max_words``, yield the n-gram count per text and the bucket id of every n-gram."""
        data, starts, ends, word_counts = _normalize_and_tokenize(texts)
        remaining_words = np.repeat(
            sizes_to_offsets(word_counts)[1:], word_counts
        ) - np.arange(len(starts))
        for n in range(1, self.max_words + 1):
            ngram_starts = np.flatnonzero(remaining_words >= n)
            hashes = checksums.of(
                data, starts[ngram_starts], ends[ngram_starts + n - 1]
            )
            yield np.maximum(word_counts - n + 1, 0), hashes % self.buckets


def bucket_counts(
    rows: DataFrame, features: NgramFeaturizer = NgramFeaturizer()
) -> np.ndarray:
    """Count n-grams per bucket over the ``text`` column of ``rows``. Each task emits at most one row per bucket."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(features.buckets, np.int64)
        checksums = SpanChecksums()
        for chunk in iter_chunks(batches):
            for _, bucket_ids in features.of(chunk["text"], checksums):
                totals += np.bincount(bucket_ids, minlength=features.buckets)
        yield pa.record_batch(
            {"bucket": np.flatnonzero(totals), "uses": totals[totals != 0]}
        )

    texts = rows.select(
        make_valid_utf8(col("text").cast("string")).alias("text")
    ).fillna("")
    partial_counts = texts.mapInArrow(count_partition, "bucket long, uses long")
    aggregated = (
        partial_counts.groupBy("bucket").agg(F.sum("uses").alias("uses")).toArrow()
    )
    totals = np.zeros(features.buckets, np.int64)
    totals[aggregated["bucket"].to_numpy()] = aggregated["uses"].to_numpy()
    return totals


def compute_bucket_log_ratios(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Return each bucket's fixed-point log ratio of ``target`` to ``corpus`` frequency, with add-one smoothing."""
    ratios = (
        (target + 1.0)
        * float(corpus.sum() + len(corpus))
        / ((corpus + 1.0) * float(target.sum() + len(target)))
    )
    return np.array(
        [math.floor(FIXED_POINT_SCALE * math.log(ratio)) for ratio in ratios], np.int64
    )


def compute_importance_weights(
    docs: DataFrame, target: DataFrame, features: NgramFeaturizer = NgramFeaturizer()
) -> DataFrame:
    """Return ``doc_key``, ``n_words``, ``n_features`` and the importance ``weight`` for ``target``, per input row."""
    log_ratios = compute_bucket_log_ratios(
        *run_concurrently(
            docs.sparkSession,
            lambda rows: bucket_counts(rows, features),
            [docs, target],
        )
    )

    def make_weight_fn():
        checksums = SpanChecksums()

        def compute_weights(chunk: pa.RecordBatch) -> dict:
            counts, weights = [], []
            for ngram_counts, bucket_ids in features.of(chunk["text"], checksums):
                counts.append(ngram_counts)
                weights.append(
                    np.diff(
                        sizes_to_offsets(log_ratios.take(bucket_ids))[
                            sizes_to_offsets(ngram_counts)
                        ]
                    )
                )
            return {
                "n_words": counts[0],
                "n_features": sum(counts),
                "weight": sum(weights),
            }

        return compute_weights

    return map_texts(
        select_keyed_texts(docs),
        "n_words long, n_features long, weight long",
        make_weight_fn,
    )


def resample(
    docs: DataFrame,
    target: DataFrame,
    share: float = 0.05,
    min_words: int = 20,
    seed: int = 42,
    features: NgramFeaturizer = NgramFeaturizer(),
) -> DataFrame:
    """Return ``doc_id``, the ``compute_importance_weights`` columns, ``score`` and ``rank`` for each row of ``docs``.

    Among rows with at least ``min_words`` words, the top ``share`` by score (rounded down) is sampled and ranked
    from 1. All other rows have a null rank. The noise in a score depends only on ``seed`` and the document id.

    - Words are sequences of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Null or empty text
      has no words and weight 0. Texts and words are never truncated.
    - Ties are broken by ascending id, nulls last. A null id gets the same noise as an empty id.
    - Duplicate rows are counted separately, get the same score and receive consecutive ranks.
    - Only the ``text`` column of ``target`` is read; if it has no words, the target distribution is uniform. Other
      columns are ignored, and empty input returns an empty result.
    """
    if not 0 <= share <= 1:
        raise ValueError("share must be between 0 and 1")
    weights = compute_importance_weights(docs, target, features)
    scored = materialize(
        weights.withColumn("score", col("weight") + _gumbel_noise(seed))
    )
    is_eligible = col("n_words") >= min_words
    sample_size, cutoff_band = _find_sample_cutoff(scored.where(is_eligible), share)
    is_candidate = is_eligible & (_score_band() >= cutoff_band)
    candidates = scored.where(is_candidate).withColumn(
        "copy", monotonically_increasing_id()
    )
    ranked = with_row_number(
        candidates, [], [desc("score"), doc_sort_key(), "copy"], "rank"
    )
    ranked = ranked.select(
        *scored.columns, when(col("rank") <= sample_size, col("rank")).alias("rank")
    )
    return ranked.unionByName(
        scored.where(~is_candidate), allowMissingColumns=True
    ).select("doc_key.doc_id", "*")


def select_sampled_documents(docs: DataFrame, resampled: DataFrame) -> DataFrame:
    """Return the full rows of ``docs`` that have a non-null rank in ``resampled``, the output of ``resample``.

    Duplicate rows with the same id and text are all returned if any of them was sampled.
    """
    sampled_keys = resampled.where(col("rank").isNotNull()).select("doc_key").distinct()
    return join_lookup(
        select_keyed_rows(docs), materialize(sampled_keys), ["doc_key"], "left_semi"
    ).select("row.*")


def kl_divergence_reduction(
    docs: DataFrame,
    sample: DataFrame,
    target: DataFrame,
    features: NgramFeaturizer = NgramFeaturizer(),
) -> float:
    """Return KL(``target`` || ``docs``) - KL(``target`` || ``sample``) in nats; negative if the sample is further away.

    The Kullback-Leibler divergences are computed over bucket distributions with add-one smoothing. Use this to compare
    samples before training a model on them. Every row is counted in full, null texts have no features, and a table
    with no features has a uniform distribution.
    """
    counts = np.array(
        run_concurrently(
            docs.sparkSession,
            partial(bucket_counts, features=features),
            [docs, sample, target],
        )
    )
    corpus_probs, sample_probs, target_probs = (counts + 1) / (counts + 1).sum(
        axis=1, keepdims=True
    )
    return float(target_probs @ np.log(sample_probs / corpus_probs))


def _score_band() -> Column:
    """Return the score's log-scale histogram band, which is monotonically non-decreasing in the score."""
    score = col("score").cast("double")
    return (signum(score) * floor(BANDS_PER_DOUBLING * log2(1 + F.abs(score)))).cast(
        "int"
    )


def _find_sample_cutoff(eligible: DataFrame, share: float) -> tuple[int, int]:
    """Return the sample size and the band containing the lowest-scoring sampled row."""
    histogram = sorted(eligible.groupBy(_score_band()).count().collect(), reverse=True)
    sample_size = math.floor(
        Fraction(str(share)) * sum(count for _, count in histogram)
    )
    cumulative_counts = zip(histogram, accumulate(count for _, count in histogram))
    return sample_size, next(
        (band for (band, _), total in cumulative_counts if total >= sample_size), 0
    )


def _gumbel_noise(seed: int) -> Column:
    hash_input = concat(
        lit(f"{seed}:"), coalesce(col("doc_key.doc_id").cast("string"), lit(""))
    )
    uniform = (
        conv(substring(sha2(hash_input, 256), 1, 8), 16, 10).cast("double") + 0.5
    ) / float(1 << 32)
    return floor(-FIXED_POINT_SCALE * ln(-ln(uniform)))


def _normalize_and_tokenize(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Return a buffer of normalized, space-terminated words, their start and end offsets, and word counts per text."""
    raw = texts.cast(pa.binary()).to_pylist()
    normalized = np.frombuffer(
        b" ".join([*raw, b""]).translate(_NORMALIZATION_TABLE), np.uint8
    )
    in_word = normalized != SPACE
    prev_in_word = np.concatenate([[False], in_word[:-1]])
    text_offsets = sizes_to_offsets([len(text) + 1 for text in raw])
    word_counts = np.diff(
        np.searchsorted(np.flatnonzero(in_word & ~prev_in_word), text_offsets)
    )
    data = normalized[in_word | prev_in_word]
    ends = np.flatnonzero(data == SPACE)
    return data, np.concatenate([[0], ends + 1])[:-1], ends, word_counts
