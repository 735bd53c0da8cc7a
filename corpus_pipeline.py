"""Corpus pipeline: quality filtering, near-duplicate and substring deduplication, decontamination and tokenization.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing ``documents``, ``labels``
and ``benchmark``. All stages but the last preserve the input columns, including any extra ones. Empty input
produces empty output, and long texts are never truncated.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, sha2, size

from leadline.cluster import prompt_shuffle_cleanup, run_stages
from leadline.llm import bpe
from leadline.llm.decontamination import drop_contaminated
from leadline.llm.quality_rules import QualityPolicy, drop_low_quality
from leadline.llm.queries import BPE_RANKS_FILE, read_corpus_table
from leadline.llm.simhash import drop_near_duplicates
from leadline.llm.substring_dedup import deduplicate_substrings
from leadline.llm.vocabularies import resolve_vocabulary_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text.

    Thresholds are computed per ``lang``, or globally if that column is absent. Long texts are scored in full,
    and duplicate rows are either all kept or all dropped.
    """
    policy = QualityPolicy(strata=[name for name in docs.columns if name == "lang"])
    return drop_low_quality(docs, read_corpus_table(spark, sf_dir, "labels"), policy)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group. This also removes exact duplicates.

    Null, empty and blank texts form a single group. All shingles of a long text are used.
    """
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeats of earlier 20-word spans, drop documents emptied as a result, and update ``n_chars`` if present.

    Null and empty texts pass through, long texts are searched in full, and duplicate rows get identical edits.
    """
    deduped_df = deduplicate_substrings(docs, window=20)
    return (
        deduped_df.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else deduped_df
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a 10-word span with the benchmark or contain an entire shorter benchmark item.

    Null and empty texts pass through, long texts are searched in full, and duplicate rows are either all kept
    or all dropped.
    """
    return drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark"), window=10
    )


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token ids, token count and SHA-256 digest of the decoded text for each row.

    Null and empty texts have no tokens, long texts are encoded in full, and duplicate rows are preserved.
    """
    return bpe.encode(
        docs, resolve_vocabulary_path(BPE_RANKS_FILE), round_trip=True
    ).select(
        "doc_id",
        "token_ids",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("simhash_near_dedup", keep_one_per_group),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("byte_level_bpe", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output in the checkpoint directory."""
    stages = [partial(stage, spark, sf_dir=sf_dir) for _, stage in STAGES]
    with prompt_shuffle_cleanup(spark):
        return run_stages(read_corpus_table(spark, sf_dir, "documents"), stages)
