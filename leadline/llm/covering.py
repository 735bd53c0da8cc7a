"""Link 64-bit fingerprints within a Hamming radius using covering locality-sensitive hashing (Pagh, SODA 2016).

Each hash table buckets fingerprints by the bits selected by one mask. For any set of differing bits within the
radius, at least one mask excludes all of them, so there are no false negatives by construction.

Oversized buckets are split rather than collected. Their members match on the masked bits, so applying the same
construction to the remaining bits gives smaller buckets that still cover every pair within the radius. Each split
fixes about half of the remaining bits.
"""

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import count, cycle

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, explode, lit, pandas_udf, size

from leadline.cluster import materialize
from leadline.operators.joins import join_lookup

FINGERPRINT_BITS = 64
MAX_RADIUS = 8

_BUCKET_KEY = ["mask", "bits"]


def build_covering_masks(radius: int, base_mask: int = 0) -> list[int]:
    """Build masks that extend ``base_mask`` such that any 1 to ``radius`` free bits are all excluded by some mask.

    Free bits are assigned round-robin to the points of a ``radius``-dimensional space over GF(2). Any ``radius`` points
    lie in one affine hyperplane, and the masks are the 2 ** (radius + 1) - 2 halves defined by these hyperplanes.
    """
    free_bits = [
        1 << pos for pos in range(FINGERPRINT_BITS) if not base_mask >> pos & 1
    ]
    # Assign the origin and unit vectors first, so that every hyperplane splits even a small set of bits.
    points = list(zip(free_bits, cycle(sorted(range(1 << radius), key=int.bit_count))))
    hyperplane_masks = {
        sum(bit for bit, point in points if (point & normal).bit_count() % 2 == parity)
        for normal in range(1, 1 << radius)
        for parity in (0, 1)
    }
    return sorted(base_mask | mask for mask in hyperplane_masks)


def link_fingerprints(
    fingerprints: DataFrame, radius: int, bucket_rows: int = 2048
) -> DataFrame:
    """Return edges (``one``, ``other``) with the same connected components as all pairs within ``radius`` bits.

    ``fingerprints`` must have a single column of distinct longs. Each bucket emits a spanning forest rather than
    all matching pairs, and pairwise comparison is limited to buckets of at most ``bucket_rows`` fingerprints.
    """
    if not 0 <= radius <= MAX_RADIUS or bucket_rows < 1 << radius:
        raise ValueError(
            f"radius must be between 0 and {MAX_RADIUS}, and bucket_rows at least 2 ** radius"
        )

    @pandas_udf("array<long>")
    def refine_masks(masks: pd.Series) -> pd.Series:
        refined = {
            mask: build_covering_masks(radius, mask % (1 << FINGERPRINT_BITS))
            for mask in masks.unique().tolist()
        }
        signed = {
            mask: np.array(child_masks, np.uint64).view(np.int64)
            for mask, child_masks in refined.items()
        }
        return pd.Series([signed[mask] for mask in masks.tolist()], dtype=object)

    def build_forests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_spanning_forest(batch["members"], radius) for batch in batches)

    def split_buckets(members: DataFrame) -> DataFrame:
        exploded = members.select(
            "fingerprint", explode(refine_masks("mask")).alias("mask")
        )
        return exploded.withColumn("bits", col("fingerprint").bitwiseAND(col("mask")))

    entries = split_buckets(
        fingerprints.toDF("fingerprint").withColumn("mask", lit(0).cast("long"))
    )
    edge_dfs = []
    while True:
        oversized = materialize(
            entries.groupBy(*_BUCKET_KEY)
            .count()
            .where(col("count") > bucket_rows)
            .select(*_BUCKET_KEY)
        )
        buckets = (
            join_lookup(entries, oversized, _BUCKET_KEY, "left_anti")
            .repartition(*_BUCKET_KEY)
            .groupBy(*_BUCKET_KEY)
            .agg(collect_list("fingerprint").alias("members"))
            .where(size("members") > 1)
        )
        edge_dfs.append(
            materialize(
                buckets.select("members").mapInArrow(
                    build_forests, "one long, other long"
                )
            )
        )
        if oversized.isEmpty():
            return reduce(DataFrame.union, edge_dfs)
        # Deduplicate: different buckets can split into the same sub-bucket, which would otherwise never shrink.
        entries = materialize(
            split_buckets(
                join_lookup(entries, oversized, _BUCKET_KEY, "left_semi")
            ).distinct()
        )


def _spanning_forest(buckets: pa.ListArray, radius: int) -> pa.RecordBatch:
    """Compare all pairs within each bucket, vectorized across buckets, and link each member to its component's root."""
    members = buckets.flatten().to_numpy()
    bucket_ids = np.append(pc.list_parent_indices(buckets).to_numpy(), -1)
    unique_members, nodes = np.unique(members, return_inverse=True)
    roots = np.arange(len(unique_members))
    active = np.arange(len(members))
    for offset in count(1):
        active = active[bucket_ids[active] == bucket_ids[active + offset]]
        if not len(active):
            break
        matches = active[
            np.bitwise_count(
                (members[active] ^ members[active + offset]).view(np.uint64)
            )
            <= radius
        ]
        roots = _union_components(roots, nodes[matches], nodes[matches + offset])
    is_non_root = roots != np.arange(len(unique_members))
    return pa.record_batch(
        {
            "one": unique_members[is_non_root],
            "other": unique_members[roots[is_non_root]],
        }
    )


def _union_components(
    roots: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Union each (``src``, ``dst``) pair and return every node's root, the smallest node in its component."""
    while (is_disjoint := roots[src] != roots[dst]).any():
        src = roots[src[is_disjoint]]
        dst = roots[dst[is_disjoint]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
