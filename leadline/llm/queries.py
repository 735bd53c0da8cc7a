"""Predefined queries over a directory containing ``documents``, ``labels``, ``benchmark`` and ``conversations``.

Each query applies one operator to full tables. Long outputs are returned as SHA-256 digests so runs are easy to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    floor,
    format_string,
    lit,
    log2,
    sha2,
    size,
    sort_array,
)

from leadline.cluster import new_scratch_path
from leadline.llm import bpe
from leadline.llm.chat import render_speaker_perspectives
from leadline.llm.decontamination import measure_contamination
from leadline.llm.expressions import extract_matches
from leadline.llm.filter_audit import (
    STANDARD_FILTERS,
    audit_filters,
    evaluate_standard_filters,
)
from leadline.llm.language_id import fit_language_model, identify_language
from leadline.llm.quality_classifier import fit_quality_model, score_quality
from leadline.llm.quality_rules import evaluate_quality
from leadline.llm.resampling import resample
from leadline.llm.sharding import SlotMapStore, assign_shards
from leadline.llm.simhash import find_near_duplicate_groups
from leadline.llm.substring_dedup import strip_repeated_spans
from leadline.llm.token_counts import count_tokens
from leadline.llm.vocabularies import resolve_vocabulary_path
from leadline.llm.words import WORD_PATTERN

BPE_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
COUNTING_TOKENIZER_FILE = "byte_bpe_50k.json"
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Flag a deterministic 20% of document ids, plus null ids, as the holdout set excluded from training."""
    return coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(True)).alias(
        "held_out"
    )


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render every conversation from each speaker's perspective, with loss masks."""
    return render_speaker_perspectives(
        read_corpus_table(spark, data_dir, "conversations")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap a benchmark 10-gram, and report the matching benchmark items."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids = sort_array(col("item_ids").cast("array<string>"))
    return measure_contamination(docs, benchmark, window=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size(item_ids).alias("n_items"),
        _hash_array(item_ids, ",").alias("items_sha256"),
        "contaminated",
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded bytes."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return bpe.encode(
        docs, resolve_vocabulary_path(BPE_RANKS_FILE, tokenizer_dir), round_trip=True
    ).select(
        "doc_id",
        _array_size(col("token_ids")).alias("n_tokens"),
        _hash_array(col("token_ids").cast("array<string>"), ",").alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_budgets(
    spark: SparkSession,
    data_dir: str,
    limit: int = 1024,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Return each document's token count, whether it exceeds ``limit``, and how many characters fit in the limit."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return count_tokens(
        docs,
        resolve_vocabulary_path(COUNTING_TOKENIZER_FILE, tokenizer_dir),
        budgets=[limit],
    ).select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > limit).alias("over_limit"),
        col("fitting_chars")[0].cast("long").alias("fitting_chars"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the quality rules on each document, with thresholds calibrated per language on labelled documents."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return evaluate_quality(docs, labels).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
        "level",
        "false_rejection_bound",
    )


def quality_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Predict each document's probability of being high quality, using floor(log2(``n_chars``)) as metadata."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    metadata = [floor(log2("n_chars"))]
    model = fit_quality_model(docs, labels.where(~is_held_out()), metadata)
    predicted = (col("score") >= threshold).cast("int")
    return score_quality(docs, model, metadata).select(
        "doc_id", is_held_out(), "score", predicted.alias("predicted")
    )


def language_predictions(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Predict each document's language using models trained on all documents outside the holdout set."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = fit_language_model(
        docs.where(~is_held_out()),
        resolve_vocabulary_path(SENTENCEPIECE_MODEL_FILE, tokenizer_dir),
    )
    return identify_language(docs, model).select(
        "doc_id", is_held_out(), col("language").alias("lang_pred"), "score"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over 4-word shingles and its near-duplicate group (Hamming distance <= 4)."""
    groups = find_near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"), shingle_words=4, max_distance=4
    )
    return groups.select(
        "doc_id",
        format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def repeated_text_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 20-word spans seen earlier in the corpus, returning word counts and a digest of the remaining text."""
    deduplicated = strip_repeated_spans(
        read_corpus_table(spark, data_dir, "documents"), window=20
    )
    return deduplicated.withColumn(
        "kept", extract_matches(coalesce("kept_text", lit("")), WORD_PATTERN)
    ).select(
        "doc_id",
        (_array_size(col("kept")) + col("n_removed")).alias("n_words"),
        "n_removed",
        _hash_array(col("kept"), " ").alias("kept_sha256"),
    )


def balanced_shards(
    spark: SparkSession, data_dir: str, num_shards: int = 8
) -> DataFrame:
    """Assign documents to shards of near-equal byte size. ``slot`` is the document's position within its shard.

    Shards are balanced by ``bytes`` rather than by key alone, so ``grown_shard`` is null: adding a shard requires a
    new slot map.
    """
    store = SlotMapStore(spark, new_scratch_path(spark, "slot-maps"))
    return assign_shards(
        read_corpus_table(spark, data_dir, "documents"), store, num_shards
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        col("position").alias("slot"),
        lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        "map_version",
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per source, the documents removed at each step of all 120 permutations of the five standard filters."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    audit = audit_filters(
        evaluate_standard_filters(docs, labels), STANDARD_FILTERS, ["good", "toxic"]
    )
    return audit.withColumn("filter_order", array_join("filter_order", "")).drop(
        "filter"
    )


def importance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight with the benchmark as target, and its rank if it is in the 5% sample."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    resampled = resample(docs, benchmark, share=0.05, min_words=20, seed=42)
    return resampled.select("doc_id", "n_features", "weight", "score", "rank")


def _array_size(array_col: Column) -> Column:
    return size(array_col).cast("long")


def _hash_array(array_col: Column, separator: str) -> Column:
    return sha2(array_join(array_col, separator), 256)
