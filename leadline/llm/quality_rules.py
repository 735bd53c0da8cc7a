"""Rule-based quality filtering, with cutoffs calibrated to bound the false rejection rate.

All rules tighten together over a sequence of strictness levels that is fixed before any label is seen, so every
labeled document serves as holdout data. For each stratum and level, an exact binomial bound gives an upper limit on
the false rejection rate. Levels are tested from lenient to strict until one fails (fixed-sequence testing), and the
significance level is split across strata (Bonferroni correction). The guarantee then holds for any level that passes
(Angelopoulos et al., "Learn then Test", 2021).
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_min,
    col,
    explode,
    greatest,
    lit,
    min_by,
    pandas_udf,
    sequence,
    size,
    struct,
    when,
)

from leadline.cluster import materialize
from leadline.llm.batches import map_texts
from leadline.llm.binomial import clopper_pearson_upper_bound
from leadline.llm.documents import clean_binary_labels, select_keyed_texts, exclude_docs
from leadline.llm.text_statistics import STATISTIC_COLUMNS, compute_text_statistics
from leadline.operators.joins import join_lookup


@dataclass(frozen=True)
class QualityRule:
    """A rule that rejects a text when ``count`` / ``total`` exceeds a cutoff between ``lenient`` and ``strict``."""

    name: str
    count: str
    total: str
    lenient: float
    strict: float

    def ratio(self) -> Column:
        return col(self.count) / greatest(self.total, lit(1))

    def cutoffs(self, num_levels: int) -> Column:
        """Return an array of cutoffs indexed by level. Level 0 disables the rule."""
        return array(
            *map(
                lit,
                [np.inf, *np.geomspace(self.lenient, self.strict, num_levels).tolist()],
            )
        )


QUALITY_RULES = (
    QualityRule("symbols", "n_symbols", "word_chars", lenient=0.4, strict=0.01),
    QualityRule("capitals", "n_capitals", "word_chars", lenient=0.8, strict=0.15),
    QualityRule("digits", "n_digits", "word_chars", lenient=0.8, strict=0.15),
    QualityRule("exclamations", "n_exclamations", "n_words", lenient=2.0, strict=0.05),
    QualityRule("repeated_lines", "n_dup_lines", "n_lines", lenient=0.95, strict=0.5),
    QualityRule("long_words", "word_chars", "n_words", lenient=50.0, strict=10.0),
    QualityRule("short_words", "n_words", "word_chars", lenient=0.9, strict=0.33),
)


@dataclass(frozen=True)
class QualityPolicy:
    """Configuration for quality filtering and cutoff calibration.

    With probability ``confidence``, simultaneously across all strata, the ``rules`` reject at most
    ``max_false_rejection`` of the good documents that pass the two base rules: at least ``min_words`` words, and at
    most ``max_repeat_percent`` percent of the words in repeated trigrams.
    """

    strata: Sequence[str] = ("lang",)
    max_false_rejection: float = 0.05
    confidence: float = 0.95
    rules: Sequence[QualityRule] = QUALITY_RULES
    levels: int = 24
    min_words: int = 50
    max_repeat_percent: int = 50


def evaluate_quality(
    docs: DataFrame, labels: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Return the text statistics, ``base_failed``, ``failed_rules`` and ``kept`` flag for each row of ``docs``.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 junk) for a random sample of each stratum. Null and
    conflicting labels are ignored. Null is treated as its own stratum. A stratum with too few good labeled documents
    for a guarantee stays at ``level`` 0, where only the base rules apply. A ratio equal to its cutoff passes.
    Null and empty texts have no words and fail the base rules; long texts are never truncated.
    Other columns are ignored, and empty input gives an empty result.
    """
    metrics = materialize(compute_quality_metrics(docs, policy))
    return apply_cutoffs(metrics, calibrate_cutoffs(metrics, labels, policy), policy)


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Return the rows of ``docs`` that ``evaluate_quality`` marks as ``kept``."""
    return exclude_docs(
        docs, evaluate_quality(docs, labels, policy).where(~col("kept"))
    )


def compute_quality_metrics(
    docs: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Compute each document's ``stratum``, text statistics and ``base_failed`` flag without a shuffle."""
    stratum = array(*[col(name).cast("string") for name in policy.strata]).cast(
        "array<string>"
    )
    statistics_schema = ", ".join(f"{name} long" for name in STATISTIC_COLUMNS)
    texts = select_keyed_texts(docs, stratum.alias("stratum"))
    metrics = map_texts(
        texts,
        statistics_schema,
        lambda: lambda batch: compute_text_statistics(batch["text"]),
    )
    is_repetitive = 100 * col("n_repeat_words") > policy.max_repeat_percent * col(
        "n_words"
    )
    base_failed = (col("n_words") < policy.min_words) | is_repetitive
    return metrics.select("doc_key.doc_id", "*", base_failed.alias("base_failed"))


def calibrate_cutoffs(
    metrics: DataFrame, labels: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Return the selected ``level``, its ``cutoffs`` and the supporting holdout statistics for each labeled stratum.

    Among the levels that satisfy the guarantee, select the one with the fewest holdout errors, breaking ties toward
    the most lenient. The allowed false rejection rate is an upper limit, not a target.
    """
    passed_level_counts = [
        size(
            F.filter(rule.cutoffs(policy.levels), lambda cutoff: rule.ratio() <= cutoff)
        )
        for rule in policy.rules
    ]
    holdout = metrics.where(~col("base_failed")).join(
        clean_binary_labels(labels, "quality"), "doc_id"
    )
    label_counts = materialize(
        holdout.select(
            "doc_id",
            "doc_key",
            "stratum",
            "label",
            array_min(array(*passed_level_counts)).alias("fails_at"),
        )
        .distinct()
        .groupBy("stratum", "fails_at")
        .agg(F.sum("label").alias("good"), F.sum(1 - col("label")).alias("junk"))
    )
    alpha = (1 - policy.confidence) / max(
        1, label_counts.select("stratum").distinct().count()
    )

    @pandas_udf("double")
    def compute_upper_bound(good_rejected: pd.Series, n_good: pd.Series) -> pd.Series:
        return pd.Series(
            [
                clopper_pearson_upper_bound(*pair, alpha)
                for pair in zip(good_rejected.tolist(), n_good.tolist())
            ]
        )

    is_rejected = (col("fails_at") <= col("level")).cast("int")
    false_rejection_bound = when(
        col("level") > 0, compute_upper_bound("good_rejected", "n_good")
    ).otherwise(0.0)
    cumulative_window = Window.partitionBy("stratum").orderBy("level")
    error_count = col("good_rejected") + col("n_junk") - col("junk_rejected")
    summary_columns = [
        "level",
        "false_rejection_bound",
        "n_good",
        "good_rejected",
        "n_junk",
        "junk_rejected",
    ]
    cutoffs = struct(
        *[
            rule.cutoffs(policy.levels)[col("level")].alias(rule.name)
            for rule in policy.rules
        ]
    )
    return materialize(
        label_counts.withColumn("level", explode(sequence(lit(0), lit(policy.levels))))
        .groupBy("stratum", "level")
        .agg(
            F.sum("good").alias("n_good"),
            F.sum(col("good") * is_rejected).alias("good_rejected"),
            F.sum("junk").alias("n_junk"),
            F.sum(col("junk") * is_rejected).alias("junk_rejected"),
        )
        .withColumn("false_rejection_bound", false_rejection_bound)
        .withColumn(
            "guaranteed",
            F.max("false_rejection_bound").over(cumulative_window)
            <= policy.max_false_rejection,
        )
        .where("guaranteed")
        .groupBy("stratum")
        .agg(
            min_by(struct(*summary_columns), struct(error_count, "level")).alias(
                "chosen"
            )
        )
        .select("stratum", "chosen.*")
        .withColumn("cutoffs", cutoffs)
    )


def apply_cutoffs(
    metrics: DataFrame, calibration: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Evaluate document ``metrics`` against the cutoffs in ``calibration``, which may have been saved by an earlier run."""
    stratum_cutoffs = calibration.select(
        "stratum", "level", "false_rejection_bound", "cutoffs"
    )
    failed_rules = [
        when(rule.ratio() > col("cutoffs")[rule.name], rule.name)
        for rule in policy.rules
    ]
    return (
        join_lookup(metrics, stratum_cutoffs, ["stratum"], "left")
        .withColumn("failed_rules", array_compact(array(*failed_rules)))
        .select(*metrics.columns, "level", "false_rejection_bound", "failed_rules")
        .fillna({"level": 0, "false_rejection_bound": 0.0})
        .withColumn("kept", ~col("base_failed") & (size("failed_rules") == 0))
    )
