"""Near-duplicate detection by SimHash (Charikar, STOC 2002).

Fingerprints are deduplicated before the similarity search, so a large group of exact duplicates costs no more than a
single text. The distinct fingerprints are linked by the ``covering`` module, which has no false negatives.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from leadline.cluster import materialize
from leadline.llm.batches import to_list_array, map_texts, sizes_to_offsets
from leadline.llm.covering import link_fingerprints
from leadline.llm.documents import (
    doc_sort_key,
    align_key_type,
    select_keyed_rows,
    select_keyed_texts,
)
from leadline.llm.words import TokenizedTexts
from leadline.operators.graph.components import connected_components
from leadline.operators.joins import join_lookup

SHINGLE_SEED = 42

_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.int64)


def compute_fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Return ``doc_key`` and the SimHash ``fingerprint`` of the full text, as a signed long, for each input row.

    A shingle is ``shingle_words`` consecutive ASCII-lowercased words joined by spaces; a shorter text is one shingle.
    A bit is set if it is set in more than half of the shingles' XXH64 hashes, so a text without words hashes to 0.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")

    def process_batch(batch: pa.RecordBatch) -> dict:
        return {"fingerprint": _simhash(batch["text"], shingle_words)}

    return map_texts(
        select_keyed_texts(docs), "fingerprint long", lambda: process_batch
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    bucket_rows: int = 2048,
) -> DataFrame:
    """Return ``doc_id``, ``doc_key``, ``fingerprint``, ``component_id`` and ``is_first`` for each input row.

    Documents are linked if their fingerprints are within Hamming distance ``max_distance``, and each connected
    component is a group. ``component_id`` is the group's smallest id, null only if all its ids are null, and
    ``is_first`` flags that document. Null, empty and blank texts all have fingerprint 0, so they share a group.
    ``bucket_rows`` only affects performance. Other columns are ignored, and empty input gives an empty result.
    """
    fingerprints = materialize(compute_fingerprints(docs, shingle_words))
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(doc_sort_key()).alias("first"))
    )
    components = connected_components(
        link_fingerprints(distinct.select("fingerprint"), max_distance, bucket_rows)
    )
    grouped = distinct.join(
        components.withColumnRenamed("member", "fingerprint"), "fingerprint", "left"
    )
    grouped = materialize(
        grouped.withColumn("component", coalesce("component", "fingerprint"))
    )
    component_stats = grouped.groupBy("component").agg(
        F.min("first").alias("earliest"), count("*").alias("size")
    )
    linked = materialize(component_stats.where(col("size") > 1).drop("size"))
    first_key = coalesce("earliest", "first")["doc_key"].alias("first")
    by_fingerprint = materialize(
        join_lookup(grouped, linked, ["component"], "left").select(
            "fingerprint", first_key
        )
    )
    return join_lookup(fingerprints, by_fingerprint, ["fingerprint"]).select(
        "doc_key.doc_id",
        "doc_key",
        "fingerprint",
        col("first.doc_id").alias("component_id"),
        (col("doc_key") == col("first")).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the first document of each near-duplicate group, as a single row even if it is repeated in ``docs``."""
    dupes = (
        find_near_duplicate_groups(docs, shingle_words, max_distance)
        .where(~col("is_first"))
        .select("doc_key")
    )
    rows = align_key_type(select_keyed_rows(docs), dupes)
    return (
        rows.dropDuplicates(["doc_key"])
        .join(dupes.distinct(), "doc_key", "left_anti")
        .select("row.*")
    )


def _simhash(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words = TokenizedTexts(pc.ascii_lower(texts))
    short_texts = np.flatnonzero((words.counts > 0) & (words.counts < shingle_words))
    first_words = np.concatenate(
        [
            words.window_starts(shingle_words),
            sizes_to_offsets(words.counts)[short_texts],
        ]
    )
    text_idx = words.owner[first_words]

    # Join all words with single spaces so that every shingle is a slice of one buffer.
    joined = pc.binary_join(
        to_list_array(words.strings.cast(pa.binary()), [len(words.strings)]), b" "
    )[0].as_py()
    offsets = sizes_to_offsets(pc.binary_length(words.strings).to_numpy() + 1)
    starts = offsets[first_words]
    ends = offsets[first_words + np.minimum(words.counts[text_idx], shingle_words)] - 1
    digest = xxhash.xxh64_intdigest
    hashes = (
        digest(joined[start:end], SHINGLE_SEED)
        for start, end in zip(memoryview(starts), memoryview(ends))
    )
    hash_bytes = np.fromiter(hashes, "<u8", len(text_idx)).view(np.uint8).reshape(-1, 8)

    histograms = (
        np.bincount(256 * text_idx + column, minlength=256 * len(texts))
        for column in hash_bytes.T
    )
    bit_counts = np.hstack(
        [histogram.reshape(-1, 256) @ _BYTE_TO_BITS for histogram in histograms]
    )
    majority = 2 * bit_counts > np.bincount(text_idx, minlength=len(texts))[:, None]
    return np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()
