"""Benchmark decontamination by winnowing (Schleimer, Wilkerson and Aiken, SIGMOD 2003).

The minimum k-gram hash in each sliding window of words is kept as a fingerprint. Identical windows select identical
fingerprints, so joining documents to benchmark items on fingerprint has no false negatives. Each candidate match is
expanded to its surrounding windows and verified word for word, so there are no false positives either.

Only built-in Spark functions are used. Candidate matches are shuffled, but full texts are not. Each match carries a
single ID for the set of items containing its window, so a template shared by many items does not cause join fan-out.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    bit_xor,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    greatest,
    inline_outer,
    least,
    lit,
    regexp_count,
    shiftleft,
    sort_array,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zip_with,
)

from leadline.cluster import materialize
from leadline.llm.documents import select_keyed_texts, exclude_docs
from leadline.llm.expressions import (
    bind_once,
    indices,
    extract_matches,
    merge_spans,
    bloom_prefilter,
)
from leadline.operators.joins import join_lookup

# Matches runs of ASCII letters, digits and non-ASCII characters.
WORD_PATTERN = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"


def find_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 5
) -> DataFrame:
    """Return the maximal word spans in each document that are covered by windows of a single benchmark item.

    ``benchmark`` must have ``item_id`` and ``text`` columns. A window is ``window`` consecutive words of an item, with
    A-Z lowercased. A shorter item forms one window, and an item with no words has none. ``gram`` is the k-gram size
    and only affects performance.

    The result has ``doc_id``, ``doc_key``, ``item_id`` and the zero-based word positions ``start`` (inclusive) and
    ``end`` (exclusive). Duplicate items count once, and items with a null ID are reported with a null ``item_id``.
    """
    set_spans, set_items = _find_spans_by_item_set(docs, benchmark, window, gram)
    spans = merge_spans(
        join_lookup(set_spans, set_items, ["item_set"]), ["doc_key", "item_id"]
    )
    return materialize(
        spans.select("doc_key.doc_id", "doc_key", "item_id", "start", "end")
    )


def measure_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 5
) -> DataFrame:
    """Return contamination metrics for each row of ``docs``, using the same matching as ``find_contaminated_spans``.

    ``n_words`` is the word count, ``n_hit`` is the number of words in contaminated spans, ``item_ids`` lists the sorted
    non-null IDs of the matched items, and ``contaminated`` is true if any word matched. Null and empty texts have no
    words, texts are never truncated, and an empty benchmark matches nothing.
    Extra columns are ignored, and empty input yields an empty result.
    """
    spans, set_items = _find_spans_by_item_set(docs, benchmark, window, gram)
    hits = (
        merge_spans(spans, ["doc_key"])
        .groupBy("doc_key")
        .agg(F.sum(col("end") - col("start")).alias("n_hit"))
    )
    # Build the item list once per combination of item sets, and reuse it for all documents with that combination.
    doc_groups, group_sets = _assign_set_ids(
        spans.select("doc_key", "item_set").distinct(), "mix"
    )
    item_ids = sort_array(collect_set("item_id")).alias("item_ids")
    group_items = materialize(
        join_lookup(group_sets, set_items, ["item_set"]).groupBy("mix").agg(item_ids)
    )
    word_counts = select_keyed_texts(docs).select(
        "doc_key", regexp_count("text", lit(WORD_PATTERN)).cast("long").alias("n_words")
    )
    doc_stats = word_counts.join(hits.join(doc_groups, "doc_key"), "doc_key", "left")
    return join_lookup(doc_stats, group_items, ["mix"], "left").select(
        "doc_key.doc_id",
        "doc_key",
        "n_words",
        coalesce("n_hit", lit(0)).alias("n_hit"),
        coalesce("item_ids", array()).alias("item_ids"),
        col("n_hit").isNotNull().alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 5
) -> DataFrame:
    """Return the rows of ``docs`` that share no window with ``benchmark``."""
    spans, _ = _find_spans_by_item_set(docs, benchmark, window, gram)
    return exclude_docs(docs, spans)


def _find_spans_by_item_set(
    docs: DataFrame, benchmark: DataFrame, window: int, gram: int
) -> tuple[DataFrame, DataFrame]:
    """Return the merged spans per document and ``item_set``, and the mapping from ``item_set`` to ``item_id``."""
    if not 1 <= gram <= window:
        raise ValueError("gram must be between 1 and window")
    windows, set_items = _assign_set_ids(
        materialize(_build_item_windows(benchmark, window)), "item_set"
    )
    lengths = [
        length for (length,) in windows.select(F.size("words")).distinct().collect()
    ] or [window]
    index = materialize(_build_fingerprint_index(windows, lengths, gram))

    start = col("position") - col("offset")
    candidates = (
        join_lookup(
            materialize(
                _find_candidate_matches(select_keyed_texts(docs), index, lengths, gram)
            ),
            index,
            ["fingerprint"],
        )
        .where(start >= 0)
        .select(
            "doc_key",
            start.alias("start"),
            (start + col("length")).alias("end"),
            F.slice(
                "context", greatest(start - col("context_start"), lit(0)) + 1, "length"
            ).alias("words"),
        )
        .where(F.size("words") == col("end") - col("start"))
    )
    return (
        materialize(
            merge_spans(
                join_lookup(candidates, windows, ["words"]), ["doc_key", "item_set"]
            )
        ),
        set_items,
    )


def _assign_set_ids(pairs: DataFrame, id_col: str) -> tuple[DataFrame, DataFrame]:
    """Given distinct (key, member) ``pairs``, return each key's set ID in ``id_col`` and the members of each set.

    A set ID is the 128-bit XOR of the member hashes, so no task has to collect a whole set to compute it.
    """
    key_col, member_col = pairs.columns
    hash_parts = [
        bit_xor(xxhash64(lit(salt), member_col)).alias(salt) for salt in ("high", "low")
    ]
    set_ids = materialize(pairs.groupBy(key_col).agg(struct(*hash_parts).alias(id_col)))
    return (
        set_ids,
        join_lookup(pairs, set_ids, [key_col]).select(id_col, member_col).distinct(),
    )


def _tokenize(text: Column | str) -> Column:
    return extract_matches(
        translate(text, ascii_uppercase, ascii_lowercase), WORD_PATTERN
    )


def _build_item_windows(benchmark: DataFrame, window: int) -> DataFrame:
    items = benchmark.select(
        "item_id", _tokenize(coalesce("text", lit(""))).alias("words")
    )
    num_windows = greatest(F.size("words") - window + 1, least(F.size("words"), lit(1)))
    starts = items.select(
        "item_id", "words", explode(indices(num_windows)).alias("start")
    )
    return starts.select(
        F.slice("words", col("start") + 1, window).alias("words"), "item_id"
    ).distinct()


def _build_fingerprint_index(
    windows: DataFrame, lengths: list[int], gram: int
) -> DataFrame:
    """Return each item window's ``fingerprint``, its ``offset`` within the window, and the window ``length``.

    The index is deduplicated, so a fingerprint has at most one row per offset and length however many items share it.
    """
    words = col("words")
    fingerprint = coalesce(
        *[when(F.size(words) == n, _winnow(words, min(gram, n), n)[0]) for n in lengths]
    )
    index = windows.select(fingerprint.alias("own"), F.size(words).alias("length"))
    return index.select(
        "own.fingerprint", col("own.position").alias("offset"), "length"
    ).distinct()


def _find_candidate_matches(
    texts: DataFrame, index: DataFrame, lengths: list[int], gram: int
) -> DataFrame:
    """Return the document fingerprints that may occur in the benchmark, each with its surrounding words.

    Items shorter than ``gram`` need k-grams of their own length. For each k-gram size, winnowing with the shortest
    window is enough because it also selects the fingerprints of all longer windows.
    """
    min_windows = {
        min(gram, length): length for length in sorted(lengths, reverse=True)
    }
    fingerprints = concat(
        *[_winnow(col("words"), size, length) for size, length in min_windows.items()]
    )
    # Explode a plain column to stay in whole-stage codegen. Otherwise the words would be copied for each fingerprint.
    fingerprinted = texts.select(
        "doc_key", _tokenize("text").alias("words")
    ).withColumn("found", fingerprints)
    fingerprinted = fingerprinted.select("doc_key", "words", inline_outer("found"))
    max_offset = max(length - min(gram, length) for length in lengths)
    context_start = greatest(col("position") - max_offset, lit(0))
    return bloom_prefilter(fingerprinted, index, "fingerprint").select(
        "doc_key",
        "position",
        "fingerprint",
        context_start.alias("context_start"),
        F.slice("words", context_start + 1, max_offset + max(lengths)).alias("context"),
    )


def _winnow(words: Column, gram: int, window: int) -> Column:
    """Return the ``position`` and ``fingerprint`` of each window's minimum-hash k-gram, taking the leftmost on ties."""

    def unpack_rank(rank: Column) -> Column:
        position = rank.bitwiseAND(0x7FFFFFFF).cast("int")
        return struct(
            position.alias("position"),
            xxhash64(F.slice(words, position + 1, gram)).alias("fingerprint"),
        )

    # Pack the k-gram hash into the high bits and its position into the low bits, so the minimum carries its position.
    kgrams = arrays_zip(*[_drop_first(words, offset) for offset in range(gram)])
    ranks = transform(
        kgrams,
        lambda kgram, position: shiftleft(xxhash64(kgram), 32).bitwiseOR(position),
    )
    min_ranks = F.slice(
        _sliding_minima(ranks, window - gram + 1),
        1,
        greatest(F.size(words) - window + 1, lit(0)),
    )
    return transform(array_distinct(min_ranks), unpack_rank)


def _sliding_minima(values: Column, width: int) -> Column:
    """Return the minimum of the ``width`` values starting at each position, combining two overlapping half-windows."""
    if width == 1:
        return values
    half_minima = _sliding_minima(values, (width + 1) // 2)
    return bind_once(
        half_minima,
        lambda mins: zip_with(
            mins, _drop_first(mins, width // 2), lambda a, b: least(a, b)
        ),
    )


def _drop_first(values: Column, count: int) -> Column:
    return F.slice(values, count + 1, F.size(values))
