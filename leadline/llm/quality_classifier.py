"""A quality classifier: a factorization machine (Rendle, ICDM 2010) over hashed words, structure and metadata.

Each feature has a weight and a short latent factor vector, and each pairwise interaction is the dot product of two
such vectors. Pairs are never enumerated: their sum is half of (sum of vectors)^2 - (sum of squares), which takes
time linear in the number of features.

Training uses iterative parameter mixing (McDonald, Hall and Mann, 2010): tasks run AdaGrad on shards of the
examples, and only their model parameters are collected and averaged. Scoring requires no shuffle.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, broadcast, lit, pmod, struct, xxhash64

from leadline.cluster import materialize, run_concurrently
from leadline.llm.batches import to_list_array, map_texts, sizes_to_offsets
from leadline.llm.documents import clean_binary_labels, select_keyed_texts
from leadline.llm.text_statistics import compute_text_statistics
from leadline.llm.words import TokenizedTexts

# Structure features: these (numerator, denominator) ratios, followed by word count, mean word length and a bias term.
RATIO_FEATURES = [
    ("n_symbols", "word_chars"),
    ("n_capitals", "word_chars"),
    ("n_digits", "word_chars"),
    ("n_exclamations", "word_chars"),
    ("n_stops", "word_chars"),
    ("n_lines", "n_words"),
    ("n_repeat_words", "n_words"),
    ("n_dup_lines", "n_lines"),
]
NUM_STRUCTURE_FEATURES = len(RATIO_FEATURES) + 3
METADATA_BUCKETS = 1 << 10
WORD_FEATURE_OFFSET = NUM_STRUCTURE_FEATURES + METADATA_BUCKETS

# L2 norm of each text's word features, large enough that one word among hundreds can still change the prediction.
WORD_VECTOR_NORM = 8


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. At most ``max_examples`` labeled documents are sampled, by a hash of their ID.

    In each of the ``mixes`` rounds, every shard trains for one epoch or ``min_steps`` steps, whichever is longer.
    Use ``compare_learning_rates`` to tune the learning rates for a corpus.
    """

    max_examples: int = 40_000
    word_buckets: int = 1 << 16
    factors: int = 8
    shards: int = 4
    mixes: int = 4
    min_steps: int = 40
    batch_size: int = 32
    weight_step: float = 1.0
    factor_step: float = 0.1
    word_penalty: float = 0.0001
    seed: int = 0


class SparseFeatures(NamedTuple):
    """Concatenated sparse vectors of feature ``ids`` and ``values``, with ``sizes`` entries each (at least one)."""

    ids: np.ndarray
    values: np.ndarray
    sizes: np.ndarray

    def totals(self, entries: np.ndarray) -> np.ndarray:
        """Sum ``entries`` along the last axis for each vector."""
        return np.add.reduceat(entries, sizes_to_offsets(self.sizes)[:-1], axis=-1)


@dataclass(frozen=True)
class FactorizationMachine:
    """A model with one ``parameters`` column per feature: the linear weight in row 0, followed by the latent factors."""

    parameters: np.ndarray

    @property
    def word_buckets(self) -> int:
        return self.parameters.shape[1] - WORD_FEATURE_OFFSET

    def logits(self, features: SparseFeatures) -> np.ndarray:
        return self._forward(features)[0]

    def gradient(
        self, features: SparseFeatures, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the active feature IDs and the gradient of the mean log loss for their parameter columns."""
        logits, terms, sums = self._forward(features)
        entry_gradients = np.repeat(sums, features.sizes, axis=1) - terms
        entry_gradients[0] = 1
        entry_gradients *= (
            np.repeat((_sigmoid(logits) - labels) / len(labels), features.sizes)
            * features.values
        )
        active_ids, inverse_indices = np.unique(features.ids, return_inverse=True)
        return active_ids, np.stack(
            [np.bincount(inverse_indices, row) for row in entry_gradients]
        )

    def _forward(
        self, features: SparseFeatures
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        terms = self.parameters.take(features.ids, axis=1) * features.values
        sums = features.totals(terms)
        sum_of_squares = features.totals(np.square(terms[1:]).sum(axis=0))
        return (
            sums[0] + (np.square(sums[1:]).sum(axis=0) - sum_of_squares) / 2,
            terms,
            sums,
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[Column | str] = (),
    training: TrainingConfig = TrainingConfig(),
) -> FactorizationMachine:
    """Train a model to predict ``labels.quality`` (1 good, 0 junk) from the full text and categorical ``metadata`` of ``docs``.

    Null and conflicting labels are ignored, and examples are deduplicated by ``doc_id``. With no training examples,
    the model scores every document 0.5.
    """
    return _fit(_build_examples(docs, labels, metadata, training), training)


def compare_learning_rates(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[Column | str] = (),
    training: TrainingConfig = TrainingConfig(),
    weight_learning_rates: Sequence[float] = (0.03, 0.1, 0.3, 1.0),
    factor_learning_rates: Sequence[float] = (0.001, 0.01, 0.1),
) -> dict[TrainingConfig, float]:
    """Grid-search the learning rates of ``training`` and return each config's validation log loss, best first.

    Inputs are the same as for ``fit_quality_model``. The examples are split 80/20 into training and validation sets,
    so the caller's held-out labels do not influence the selection. If the validation set is empty, every loss is 0.
    """
    examples = _build_examples(docs, labels, metadata, training)
    is_validation = pmod(xxhash64("draw"), lit(5)) == 0
    candidates = [
        replace(training, weight_step=weight_lr, factor_step=factor_lr)
        for weight_lr, factor_lr in product(
            weight_learning_rates, factor_learning_rates
        )
    ]

    def compute_validation_loss(candidate: TrainingConfig) -> float:
        return _log_loss(
            _fit(examples.where(~is_validation), candidate),
            examples.where(is_validation),
        )

    return dict(
        sorted(
            zip(
                candidates,
                run_concurrently(
                    docs.sparkSession, compute_validation_loss, candidates
                ),
            ),
            key=lambda pair: pair[1],
        )
    )


def score_quality(
    docs: DataFrame, model: FactorizationMachine, metadata: Sequence[Column | str] = ()
) -> DataFrame:
    """Return ``doc_id``, ``doc_key`` and ``score``, the probability that the full text is good, for each row of ``docs``.

    ``metadata`` must match what the model was trained with; null is treated as its own category. Null and empty texts
    are scored on their metadata and zero word counts. Other columns are ignored, and empty input gives an empty result.
    """

    def score_batch(batch: pa.RecordBatch) -> dict:
        return {
            "score": _sigmoid(
                model.logits(extract_features(batch, model.word_buckets)).astype(
                    np.float64
                )
            )
        }

    scored_docs = map_texts(
        _prepare_inputs(docs, metadata), "score double", lambda: score_batch
    )
    return scored_docs.select("doc_key.doc_id", "doc_key", "score")


def extract_features(batch: pa.RecordBatch, word_buckets: int) -> SparseFeatures:
    """Build sparse feature vectors from a batch with ``text`` and ``metadata`` columns."""
    counts = compute_text_statistics(batch["text"])
    structure_features = np.column_stack(
        [
            *(
                3 * np.sqrt(counts[numerator] / np.maximum(counts[denominator], 1))
                for numerator, denominator in RATIO_FEATURES
            ),
            np.log1p(counts["n_words"]) / 2 - 2.5,
            np.log1p(counts["word_chars"] / np.maximum(counts["n_words"], 1)) - 1.8,
            np.ones(len(batch)),
        ]
    )
    words = TokenizedTexts(pc.ascii_lower(batch["text"]))
    buckets = (words.hashes() % np.uint64(word_buckets)).astype(np.int64)
    row_bucket_keys, term_counts = np.unique(
        words.owner * word_buckets + buckets, return_counts=True
    )
    word_row_indices, bucket_ids = np.divmod(row_bucket_keys, word_buckets)
    metadata = batch["metadata"].flatten().to_numpy()
    feature_blocks = [
        (
            *np.indices(structure_features.shape).reshape(2, -1),
            structure_features.ravel(),
        ),
        (
            pc.list_parent_indices(batch["metadata"]).to_numpy(),
            NUM_STRUCTURE_FEATURES + metadata,
            np.ones(len(metadata)),
        ),
        (
            word_row_indices,
            WORD_FEATURE_OFFSET + bucket_ids,
            WORD_VECTOR_NORM * np.sqrt(term_counts / words.counts[word_row_indices]),
        ),
    ]
    row_indices, ids, values = map(np.concatenate, zip(*feature_blocks))
    order = np.argsort(row_indices, kind="stable")
    return SparseFeatures(
        ids[order].astype(np.int32),
        values[order].astype(np.float32),
        np.bincount(row_indices),
    )


def _prepare_inputs(docs: DataFrame, metadata: Sequence[Column | str]) -> DataFrame:
    buckets = [
        pmod(xxhash64(lit(index), column), lit(METADATA_BUCKETS))
        for index, column in enumerate(metadata)
    ]
    return select_keyed_texts(
        docs, array(*buckets).cast("array<int>").alias("metadata")
    )


def _build_examples(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[Column | str],
    training: TrainingConfig,
) -> DataFrame:
    valid_labels = clean_binary_labels(labels, "quality").join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    sampling_hash = xxhash64("doc_id", lit(training.seed))
    sampled_labels = materialize(
        valid_labels.orderBy(sampling_hash, "doc_id").limit(training.max_examples)
    )
    texts = (
        _prepare_inputs(docs, metadata)
        .select("doc_key.doc_id", "*")
        .join(broadcast(sampled_labels), "doc_id")
    )

    def featurize_batch(batch: pa.RecordBatch) -> dict:
        ids, values, sizes = extract_features(batch, training.word_buckets)
        return {
            "ids": to_list_array(ids, sizes),
            "values": to_list_array(values, sizes),
        }

    return materialize(
        map_texts(texts, "ids array<int>, values array<float>", lambda: featurize_batch)
        .groupBy("doc_id")
        .agg(F.min(struct("label", "ids", "values")).alias("example"))
        .select(
            pmod(sampling_hash, lit(training.shards)).alias("shard"),
            sampling_hash.alias("draw"),
            "example.*",
        )
    )


def _fit(examples: DataFrame, training: TrainingConfig) -> FactorizationMachine:
    shape = (1 + training.factors, WORD_FEATURE_OFFSET + training.word_buckets)
    if examples.isEmpty():
        return FactorizationMachine(np.zeros(shape, np.float32))
    parameters = (
        np.random.default_rng(training.seed).normal(0, 0.01, shape).astype(np.float32)
    )
    for round_index in range(training.mixes):
        parameters = _train_and_average_shards(
            examples, parameters, training, round_index
        )
    return FactorizationMachine(parameters)


def _log_loss(model: FactorizationMachine, examples: DataFrame) -> float:
    def compute_losses(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            margins = (1 - 2 * batch["label"].to_numpy()) * model.logits(
                _to_sparse_features(batch)
            ).astype(np.float64)
            yield pa.record_batch({"loss": np.logaddexp(0, margins)})

    return (
        examples.mapInArrow(compute_losses, "loss double").agg(avg("loss")).first()[0]
        or 0.0
    )


def _to_sparse_features(examples: pa.Table | pa.RecordBatch) -> SparseFeatures:
    ids, values = (
        pc.list_flatten(examples[name]).to_numpy() for name in ("ids", "values")
    )
    return SparseFeatures(ids, values, pc.list_value_length(examples["ids"]).to_numpy())


def _train_and_average_shards(
    examples: DataFrame,
    parameters: np.ndarray,
    training: TrainingConfig,
    round_index: int,
) -> np.ndarray:
    """Train each shard starting from ``parameters`` and return the average of the results, weighted by shard size."""

    def train_shard(shard: pa.Table) -> pa.Table:
        trained_parameters = _run_sgd(
            shard.sort_by("draw").combine_chunks(),
            parameters.copy(),
            training,
            round_index,
        )
        return pa.table(
            {
                "shard": shard["shard"][:1],
                "size": [len(shard)],
                "parameters": [trained_parameters.tobytes()],
            }
        )

    results = (
        examples.groupBy("shard")
        .applyInArrow(train_shard, "shard long, size long, parameters binary")
        .collect()
    )
    _, sizes, serialized_models = zip(*sorted(results))
    models = [
        np.frombuffer(model, np.float32).reshape(parameters.shape)
        for model in serialized_models
    ]
    return np.average(models, axis=0, weights=sizes).astype(np.float32)


def _run_sgd(
    shard: pa.Table, parameters: np.ndarray, training: TrainingConfig, round_index: int
) -> np.ndarray:
    model = FactorizationMachine(parameters)
    learning_rates = np.array(
        [[training.weight_step]] + [[training.factor_step]] * training.factors
    ) / np.sqrt(1 + round_index)
    squared_gradient_sums = np.full_like(parameters, 1e-3)
    order = np.random.default_rng([training.seed, round_index]).permutation(len(shard))
    order = np.resize(order, max(len(shard), training.min_steps * training.batch_size))
    for start in range(0, len(order), training.batch_size):
        batch = shard.take(order[start : start + training.batch_size])
        active_ids, gradient = model.gradient(
            _to_sparse_features(batch), batch["label"].to_numpy()
        )
        gradient += (
            training.word_penalty
            * (active_ids >= WORD_FEATURE_OFFSET)
            * parameters[:, active_ids]
        )
        squared_gradient_sums[:, active_ids] += np.square(gradient)
        parameters[:, active_ids] -= (
            learning_rates * gradient / np.sqrt(squared_gradient_sums[:, active_ids])
        )
    return parameters


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
