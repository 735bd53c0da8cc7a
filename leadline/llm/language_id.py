"""Language identification with unigram models over a fixed subword vocabulary.

Each language assigns a probability to every piece. The forward algorithm sums a text's likelihood over all
segmentations, so no language is scored on a segmentation that favors another. The probabilities are fitted by
expectation maximization (Kudo, "Subword Regularization", 2018): Spark counts the words of all labelled texts once,
and each iteration sums the expected piece counts of the distinct words.

Languages are trained and scored in blocks, so no process holds more than one block of probabilities in memory.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    col,
    count_if,
    exp,
    explode,
    lit,
    sequence,
    struct,
    when,
)

from leadline.cluster import materialize
from leadline.llm.batches import BatchCache, iter_chunks, map_texts, split_by_size
from leadline.llm.documents import select_keyed_texts
from leadline.llm.segmentations import Lattice, Vocabulary
from leadline.llm.vocabularies import read_pieces
from leadline.llm.words import TokenizedTexts

UNDETERMINED = "und"

LATTICE_CHARS = 1 << 17

# Translation table that maps ASCII digits, punctuation and control characters to spaces.
_LETTERS_ONLY_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalpha() else ord(" ") for byte in range(256)
)


@dataclass(frozen=True)
class LanguageBlock:
    """A block of ``languages`` with their log priors and a table of expected piece counts (``uses``) per ``cell``.

    ``cell`` is the flattened index ``language_index * vocab_size + piece_id``, with languages indexed within the block.
    """

    languages: list[str]
    log_priors: np.ndarray
    uses: DataFrame


@dataclass(frozen=True)
class LanguageModel:
    """Unigram models for all languages, grouped into ``blocks``.

    ``smoothing`` is the fraction of each language's probability mass that is spread uniformly over all pieces.
    """

    vocabulary: Vocabulary
    smoothing: float
    blocks: list[LanguageBlock]

    @property
    def languages(self) -> list[str]:
        return [language for block in self.blocks for language in block.languages]

    def log_probabilities(self, block: LanguageBlock) -> np.ndarray:
        """Return the smoothed log probabilities for ``block``, with one row per language and one column per piece."""
        table = block.uses.toArrow()
        vocab_size = len(self.vocabulary.pieces)
        counts = np.bincount(
            table["cell"].to_numpy(),
            table["uses"].to_numpy(),
            len(block.languages) * vocab_size,
        )
        counts = counts.reshape(-1, vocab_size)
        return np.log(
            (1 - self.smoothing) * counts / counts.sum(axis=1, keepdims=True)
            + self.smoothing / vocab_size
        )


def fit_language_model(
    examples: DataFrame,
    pieces_path: str,
    iterations: int = 3,
    smoothing: float = 0.001,
    block_size: int = 64,
) -> LanguageModel:
    """Fit a model on the full ``text`` of all ``examples`` with a non-null ``lang``, counting each row once.

    ``pieces_path`` points to a SentencePiece model, of which only the pieces are used. Languages whose texts have no
    words are skipped. Any number of languages is supported; each pass over the texts handles ``block_size`` of them.
    """
    if iterations < 1 or block_size < 1:
        raise ValueError("iterations and block_size must be at least 1")
    model = LanguageModel(Vocabulary(read_pieces(pieces_path)), smoothing, [])
    texts = examples.select(
        col("lang").cast("string"), col("text").cast("string")
    ).dropna()
    chunk_counts = map_texts(texts, "word string, uses long", lambda: _count_words)
    word_counts = materialize(
        chunk_counts.groupBy("lang", col("word").alias("text")).agg(
            F.sum("uses").alias("uses")
        )
    )
    doc_counts = examples.groupBy(col("lang").cast("string").alias("lang")).count()
    doc_counts = dict(
        doc_counts.join(word_counts.select("lang").distinct(), "lang").collect()
    )

    all_languages = sorted(doc_counts)
    vocab_size = len(model.vocabulary.pieces)
    for languages in (
        all_languages[start : start + block_size]
        for start in range(0, len(all_languages), block_size)
    ):
        log_priors = np.log([doc_counts[lang] for lang in languages]) - np.log(
            sum(doc_counts.values())
        )
        block = None
        for _ in range(iterations):
            log_probs = (
                model.log_probabilities(block)
                if block
                else np.full((len(languages), vocab_size), -np.log(vocab_size))
            )
            piece_counts = _compute_expected_counts(
                word_counts.where(col("lang").isin(languages)),
                model.vocabulary,
                languages,
                log_probs,
            )
            block = LanguageBlock(languages, log_priors, materialize(piece_counts))
        model.blocks.append(block)
    return model


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``doc_key``, the most likely ``language`` and its posterior ``score`` for each input row.

    Texts are lowercased, stripped of ASCII digits and punctuation, and scored without truncation. Ties go to the
    language that sorts first. A text that is null or has no letters gets ``und`` with score 0, as does every text if
    the model has no languages. Texts are never shuffled. Extra columns are ignored, and empty input yields an empty
    result.
    """
    texts = select_keyed_texts(docs)
    if not model.blocks:
        defaults = {"language": lit(UNDETERMINED), "score": lit(0.0)}
        return texts.select("doc_key.doc_id", "doc_key").withColumns(defaults)
    scored = [
        _score_language_block(texts, model, block).withColumn("block", lit(n))
        for n, block in enumerate(model.blocks)
    ]
    prediction = struct("cost", "language", "odds")
    block_id = col("block")
    predictions = array(
        *[F.min(when(block_id == i, prediction)) for i in range(len(scored))]
    )
    best = array_min("verdicts")
    normalizer = aggregate(
        "verdicts",
        lit(0.0),
        lambda acc, x: acc + x["odds"] * exp(best["cost"] - x["cost"]),
    )
    return (
        reduce(DataFrame.union, scored)
        .groupBy("doc_key", "has_letter")
        .agg(predictions.alias("verdicts"), count_if(block_id == 0).alias("copies"))
        .withColumn("copy", explode(sequence(lit(1), "copies")))
        .select(
            "doc_key.doc_id",
            "doc_key",
            when(col("has_letter"), best["language"])
            .otherwise(UNDETERMINED)
            .alias("language"),
            when(col("has_letter"), 1 / normalizer).otherwise(0.0).alias("score"),
        )
    )


def _score_language_block(
    texts: DataFrame, model: LanguageModel, block: LanguageBlock
) -> DataFrame:
    """Return the most likely ``language`` in ``block`` for each text.

    ``cost`` is its negative log probability, and ``odds`` is the block's total probability divided by that language's.
    """
    vocabulary = model.vocabulary
    log_probs = model.log_probabilities(block)
    languages = np.array(block.languages, object)
    log_priors = block.log_priors

    def score_words(words: list[str]) -> list[bytes]:
        batch_scores = []
        for start, end in split_by_size([len(word) for word in words], LATTICE_CHARS):
            lattice = Lattice(vocabulary, words[start:end])
            batch_scores.append(
                [lattice.log_likelihoods(row[lattice.pieces]) for row in log_probs]
            )
        return [row.tobytes() for row in np.hstack(batch_scores).T]

    def make_scorer():
        cache = BatchCache(score_words)

        def score_chunk(chunk: pa.RecordBatch) -> dict:
            words = _tokenize(chunk["text"])
            distinct_words, word_ids = words.distinct()
            word_scores = np.frombuffer(cache.joined([distinct_words])[0]).reshape(
                -1, len(languages)
            )
            scores = np.column_stack(
                [
                    np.bincount(words.owner, column[word_ids], len(chunk))
                    for column in word_scores.T
                ]
            )
            scores = scores + log_priors
            max_scores = scores.max(axis=1)
            return {
                "has_letter": pc.match_substring_regex(chunk["text"], r"\pL"),
                "language": languages[scores.argmax(axis=1)],
                "cost": -max_scores,
                "odds": np.exp(scores - max_scores[:, None]).sum(axis=1),
            }

        return score_chunk

    return materialize(
        map_texts(
            texts,
            "has_letter boolean, language string, cost double, odds double",
            make_scorer,
        )
    )


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    lowered = pc.utf8_lower(texts).cast(pa.binary()).to_pylist()
    return TokenizedTexts(
        pa.array(
            [text.translate(_LETTERS_ONLY_TABLE) for text in lowered], pa.binary()
        ).view(pa.string())
    )


def _count_words(chunk: pa.RecordBatch) -> dict:
    """Count word occurrences per language in ``chunk``, attributing each count to the language's first row."""
    words = _tokenize(chunk["text"])
    encoded = words.strings.dictionary_encode()
    row_lang_ids = chunk["lang"].dictionary_encode().indices.to_numpy()
    _, first_rows = np.unique(row_lang_ids, return_index=True)
    flat_indices = (
        encoded.indices.to_numpy().astype(np.int64) * len(first_rows)
        + row_lang_ids[words.owner]
    )
    flat_indices, counts = np.unique(flat_indices, return_counts=True)
    word_ids, lang_ids = np.divmod(flat_indices, len(first_rows))
    return {
        "owner": first_rows[lang_ids],
        "word": encoded.dictionary.take(word_ids),
        "uses": counts,
    }


def _compute_expected_counts(
    word_counts: DataFrame,
    vocabulary: Vocabulary,
    languages: list[str],
    log_probs: np.ndarray,
) -> DataFrame:
    """Compute the expected count of each piece per language with the forward-backward algorithm (the E-step)."""

    def accumulate_counts(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(log_probs.size)
        for chunk in iter_chunks(batches):
            lattice = Lattice(vocabulary, chunk["text"].to_pylist())
            word_ids = lattice.words()
            lang_ids = pc.index_in(chunk["lang"], pa.array(languages)).to_numpy()
            flat_indices = lang_ids[word_ids] * len(vocabulary.pieces) + lattice.pieces
            posteriors = lattice.posteriors(log_probs.ravel()[flat_indices])
            np.add.at(
                totals, flat_indices, posteriors * chunk["uses"].to_numpy()[word_ids]
            )
        yield pa.record_batch(
            {"cell": np.flatnonzero(totals), "uses": totals[totals != 0]}
        )

    return (
        word_counts.mapInArrow(accumulate_counts, "cell long, uses double")
        .groupBy("cell")
        .agg(F.sum("uses").alias("uses"))
    )
