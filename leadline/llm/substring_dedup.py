"""Substring deduplication on a compacted de Bruijn graph of words.

1. Minimizers (Roberts et al., 2004) select the candidate *passages* that may contain a repeat. Equal windows have
   equal minimizers, so there are no false negatives, and most of the corpus never enters the graph.
2. Every window of a passage, a k-mer of words, is an *edge*. Edges that occur once are dropped.
3. Joining each node's incoming and outgoing edges finds the branch nodes. The *paths* between branches are
   compacted to a first edge, a length and the coordinate of their first occurrence, called the source.
4. A path occurs in full wherever its first edge does. Each such *copy* is verified against the words at the source
   before it is removed.

Edges are counted map-side and every copy joins to a single source, so even a passage shared by a third of the corpus
causes neither a skewed group nor a pairwise blowup. Edges are keyed by 128-bit hashes, for a collision probability of
about 10^-12 over 10^13 windows. Even a collision could not remove unique text, as step 4 compares SHA-256 digests of
the words.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    flatten,
    get,
    inline,
    lead,
    least,
    lit,
    regexp_extract,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from leadline.cluster import materialize, prompt_shuffle_cleanup
from leadline.llm.batches import map_texts, sizes_to_offsets
from leadline.llm.documents import (
    doc_sort_key,
    align_key_type,
    select_keyed_rows,
    select_keyed_texts,
)
from leadline.llm.expressions import (
    indices,
    extract_matches,
    merge_spans,
    bloom_prefilter,
)
from leadline.llm.words import WHITESPACE_CHARS, WORD_PATTERN, TokenizedTexts
from leadline.operators.joins import join_lookup
from leadline.operators.ordering import with_row_number

MINIMIZER_WORDS = 8

# Longer candidate spans are split into several passages, which bounds the size of every row and group in the graph.
PASSAGE_WINDOWS = 4096

# A window's coordinate is its passage number times this stride, plus its offset in the passage. Passages are numbered
# in corpus order, so a smaller coordinate means an earlier window.
PASSAGE_STRIDE = 2 * PASSAGE_WINDOWS

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def find_repeated_spans(docs: DataFrame, window: int = 20) -> DataFrame:
    """Find spans of at least ``window`` words that also start earlier in the same document or in one with a smaller id.

    The result has ``doc_id``, ``doc_key``, the word positions ``start`` (zero-based) and ``end`` (exclusive), and the
    first occurrence as ``source_doc_id`` and ``source_start``. Every repeated window lies in exactly one span, so
    adjacent spans can overlap. Words are compared exactly, ignoring the whitespace between them.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    with prompt_shuffle_cleanup(docs.sparkSession):
        texts = select_keyed_texts(docs)
        passages = materialize(_find_candidate_passages(texts, window))
        occurrences = _extract_edge_occurrences(passages, window)
        paths = _with_digests(
            _compact_paths(materialize(_find_repeated_edges(occurrences))),
            passages,
            window,
        )
        sources = materialize(
            paths.select(
                "edge",
                "windows",
                struct("coordinate", "doc_key.doc_id", "start", "digest").alias(
                    "source"
                ),
            )
        )
        candidates = materialize(
            bloom_prefilter(occurrences.select("edge", "coordinate"), sources, "edge")
        )
        copies = join_lookup(candidates, sources, ["edge"])
        copies = copies.where(col("coordinate") > col("source.coordinate")).drop("edge")
        return materialize(
            _with_digests(copies, passages, window)
            .where(col("digest") == col("source.digest"))
            .select(
                "doc_key.doc_id",
                "doc_key",
                "start",
                (col("start") + col("windows") + window - 1).alias("end"),
                col("source.doc_id").alias("source_doc_id"),
                col("source.start").alias("source_start"),
            )
        )


def strip_repeated_spans(docs: DataFrame, window: int = 20) -> DataFrame:
    """Return ``doc_id``, ``doc_key``, ``n_removed``, ``kept_text`` and the original ``row`` for each input row.

    Each word in a span from ``find_repeated_spans`` is removed with its trailing whitespace; the rest of the text is
    unchanged. Spans are detected on the input, not on the stripped text. Texts that are null or shorter than ``window``
    words are never modified, and texts of any length are searched in full. Duplicate rows count as one document, not as
    copies of each other. Other columns are preserved inside ``row``, and empty input gives an empty result.
    """
    spans_by_doc = (
        merge_spans(find_repeated_spans(docs, window), ["doc_key"])
        .groupBy("doc_key")
        .agg(
            F.sum(col("end") - col("start")).alias("n_removed"),
            sort_array(collect_list(struct("start", "end"))).alias("cuts"),
        )
    )
    text = col("row.text")
    kept_text = when(col("cuts").isNull(), text).otherwise(
        _remove_word_spans(text, col("cuts"))
    )
    n_removed = coalesce("n_removed", lit(0))
    rows = select_keyed_rows(docs).join(spans_by_doc, "doc_key", "left")
    return rows.select(
        "doc_key.doc_id",
        "doc_key",
        n_removed.alias("n_removed"),
        kept_text.alias("kept_text"),
        "row",
    )


def deduplicate_substrings(docs: DataFrame, window: int = 20) -> DataFrame:
    """Return ``docs`` with repeated spans stripped from the text, dropping rows that lose all their words."""
    rows = strip_repeated_spans(docs, window).where(
        (col("n_removed") == 0) | col("kept_text").rlike(WORD_PATTERN)
    )
    return rows.select(
        col("row").withField("text", col("kept_text")).alias("row")
    ).select("row.*")


def _find_candidate_passages(texts: DataFrame, window: int) -> DataFrame:
    """Return numbered passages whose windows have a minimizer that occurs elsewhere, with their words as ``text``."""
    runs = _compute_all_minimizer_runs(texts, window)
    by_minimizer = Window.partitionBy(coalesce("minimizer", xxhash64("doc_key")))
    shared_runs = runs.withColumn(
        "shared", col("shared") | (count("*").over(by_minimizer) > 1)
    ).where("shared")
    passage_spans = (
        merge_spans(shared_runs, ["doc_key"])
        .withColumn(
            "start", explode(sequence("start", col("end") - 1, lit(PASSAGE_WINDOWS)))
        )
        .withColumn(
            "length",
            least(col("end") - col("start"), lit(PASSAGE_WINDOWS)) + window - 1,
        )
    )
    passages_by_doc = materialize(
        with_row_number(
            materialize(passage_spans), [], [doc_sort_key(), "start"], "passage"
        )
        .groupBy("doc_key")
        .agg(collect_list(struct("passage", "start", "length")).alias("wanted"))
    )
    return (
        align_key_type(texts, passages_by_doc)
        .join(passages_by_doc, "doc_key")
        .select(
            "doc_key", "wanted", extract_matches("text", WORD_PATTERN).alias("words")
        )
        .select("doc_key", "words", inline("wanted"))
        .withColumn(
            "text", array_join(F.slice("words", col("start") + 1, "length"), " ")
        )
        .select("passage", "doc_key", "start", "text")
        .distinct()
    )


def _compute_all_minimizer_runs(texts: DataFrame, window: int) -> DataFrame:
    """Apply ``_minimizer_runs`` to all texts.

    A run's shuffle key depends on the other rows in its batch. Sorting gives a retried task the same batches regardless
    of input order, so no runs are lost when downstream tasks read output from different attempts.
    """

    def process_batch(batch: pa.RecordBatch) -> dict:
        return _minimizer_runs(TokenizedTexts(batch["text"]), window)

    sorted_texts = texts.sortWithinPartitions("doc_key.text_hash", "doc_key")
    return map_texts(
        sorted_texts,
        "minimizer long, shared boolean, start int, end int",
        lambda: process_batch,
    )


def _minimizer_runs(words: TokenizedTexts, window: int) -> dict:
    """Return the runs ``[start, end)`` of consecutive windows whose minimum m-gram is at the same position.

    A minimizer that repeats within this batch is marked ``shared`` immediately. Only its first run has a non-null
    ``minimizer``, so a hot key shuffles one row per batch. Adjacent runs with a null minimizer are merged, which
    collapses a copy to a single row when its original is in the same batch.
    """
    hashes = words.hashes()
    gram_size = min(MINIMIZER_WORDS, window)
    gram_hashes = np.zeros(len(hashes) + window, np.uint64)
    for step in range(gram_size):
        gram_hashes[: len(hashes[step:])] += hashes[step:]
        gram_hashes *= _ODD_MULTIPLIER
    min_hashes = gram_hashes[: len(hashes)].copy()
    offsets = np.zeros(len(hashes), np.int64)
    for step in range(1, window - gram_size + 1):
        candidates = gram_hashes[step : step + len(hashes)]
        offsets[candidates < min_hashes] = step
        np.minimum(min_hashes, candidates, out=min_hashes)

    windows = words.window_starts(window)
    positions, first_idx, lengths = np.unique(
        windows + offsets[windows], return_index=True, return_counts=True
    )
    text_idx = words.owner[positions]
    starts = windows[first_idx] - sizes_to_offsets(words.counts)[text_idx]
    minimizers = pd.Series(gram_hashes[positions].view(np.int64))
    is_first = ~minimizers.duplicated().to_numpy()
    group_starts = np.flatnonzero(is_first | np.roll(is_first, 1) | (starts == 0))
    return {
        "owner": text_idx[group_starts],
        "minimizer": pa.array(minimizers, mask=~is_first).take(group_starts),
        "shared": minimizers.duplicated(keep=False).to_numpy()[group_starts],
        "start": starts[group_starts],
        "end": starts[group_starts] + np.add.reduceat(lengths, group_starts),
    }


def _extract_edge_occurrences(passages: DataFrame, window: int) -> DataFrame:
    """Return each window's ``edge`` and ``coordinate``, and the hash of the preceding word as ``before``.

    At the start of a passage the coordinate replaces that hash, which forces a branch there.
    """
    words, offset = col("words"), col("place")
    coordinate = col("passage") * PASSAGE_STRIDE + offset
    window_words = F.slice(words, offset + 1, window)
    return (
        passages.select(
            "passage",
            transform(split("text", " "), lambda word: xxhash64(word)).alias("words"),
        )
        .withColumn("place", explode(indices(size(words) - window + 1)))
        .select(
            struct(
                *[
                    xxhash64(lit(half), window_words).alias(half)
                    for half in ("high", "low")
                ]
            ).alias("edge"),
            coordinate.alias("coordinate"),
            coalesce(get(words, offset - 1), coordinate).alias("before"),
        )
    )


def _find_repeated_edges(occurrences: DataFrame) -> DataFrame:
    """Return each repeated ``edge`` with its count, first coordinate, and whether the same word always precedes it."""
    return (
        occurrences.groupBy("edge")
        .agg(
            count("*").alias("uses"),
            F.min("coordinate").alias("first"),
            (F.min("before") == F.max("before")).alias("one_way_in"),
        )
        .where(col("uses") > 1)
    )


def _compact_paths(edges: DataFrame) -> DataFrame:
    """Return each maximal non-branching path as its first ``edge``, first ``coordinate`` and length in ``windows``.

    The edges of such a path always occur together, so their first occurrences are consecutive. Nodes can therefore be
    keyed by coordinate, and a path extends from one branch to the next with no graph traversal. A node with in-degree 1
    also has out-degree 1 if its outgoing edge occurs as often as its incoming edge.
    """
    incoming = edges.select(
        (col("first") + 1).alias("coordinate"), col("uses").alias("arrivals")
    )
    outgoing = edges.select(
        col("first").alias("coordinate"), "edge", "uses", "one_way_in"
    )
    is_non_branching = coalesce(
        col("one_way_in") & (col("uses") == col("arrivals")), lit(False)
    )
    branches = incoming.join(outgoing, "coordinate", "full").where(~is_non_branching)
    next_branch = lead("coordinate").over(
        Window.partitionBy(_passage_number()).orderBy("coordinate")
    )
    paths = branches.select(
        "edge",
        "coordinate",
        (next_branch - col("coordinate")).cast("int").alias("windows"),
    )
    return paths.where(col("edge").isNotNull())


def _with_digests(spans: DataFrame, passages: DataFrame, window: int) -> DataFrame:
    """Add each span's location, as ``doc_key`` and ``start``, and a SHA-256 ``digest`` of the actual words there."""
    by_passage = spans.groupBy(_passage_number().alias("passage")).agg(
        collect_list(struct("*")).alias("spans")
    )
    offset = (col("coordinate") % PASSAGE_STRIDE).cast("int")
    words = F.slice("words", offset + 1, col("windows") + window - 1)
    return (
        passages.join(by_passage, "passage")
        .select("doc_key", "start", "spans", split("text", " ").alias("words"))
        .select("doc_key", "start", "words", inline("spans"))
        .withColumns(
            {
                "start": col("start") + offset,
                "digest": unhex(sha2(array_join(words, " "), 256)),
            }
        )
        .drop("words")
    )


def _passage_number() -> Column:
    return expr(f"coordinate div {PASSAGE_STRIDE}")


def _remove_word_spans(text: Column, spans: Column) -> Column:
    def build_mask_segment(span: Column, index: Column) -> Column:
        gap = span["start"] - coalesce(get(spans, index - 1)["end"], lit(0))
        return concat(
            array_repeat(lit(False), gap),
            array_repeat(lit(True), span["end"] - span["start"]),
        )

    words = extract_matches(text, f"{WORD_PATTERN}[{WHITESPACE_CHARS}]*")
    removal_mask = flatten(transform(spans, build_mask_segment))
    kept_words = zip_with(
        words,
        removal_mask,
        lambda word, is_removed: when(is_removed, "").otherwise(word),
    )
    return concat(
        regexp_extract(text, rf"\A[{WHITESPACE_CHARS}]*", 0), array_join(kept_words, "")
    )
