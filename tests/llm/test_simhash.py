import random
from itertools import combinations

import numpy as np
import pytest

from leadline.llm.covering import build_covering_masks, link_fingerprints
from leadline.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tests.helpers import make_df, collect_sorted
from tests.llm import plain
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    enumerate_texts,
    generate_text,
)


@pytest.mark.parametrize(
    ("radius", "fixed"),
    [(1, 0), (2, 0), (3, 0), (4, 0), (4, build_covering_masks(4)[7]), (6, 2**50 - 1)],
)
def test_masks_cover_every_bit_difference_within_radius(radius, fixed):
    free_bits = [1 << bit for bit in range(64) if not fixed >> bit & 1]
    uncovered = np.fromiter(map(sum, combinations(free_bits, radius)), np.uint64)
    for mask in build_covering_masks(radius, fixed):
        assert mask & fixed == fixed != mask
        uncovered = uncovered[uncovered & np.uint64(mask) != 0]
    assert not len(uncovered)


@pytest.mark.usefixtures("as_at_scale")
def test_splitting_skewed_buckets_preserves_components_without_generating_all_pairs(
    spark,
):
    rng = random.Random(4)
    base_fingerprint = rng.getrandbits(64)
    variable_bits = rng.sample(range(64), 26)
    values = {
        base_fingerprint
        ^ sum(1 << bit for bit in rng.sample(variable_bits, rng.randrange(9)))
        for _ in range(400)
    }
    fingerprints = {
        value - 2**63: value - 2**63
        for value in values | {rng.getrandbits(64) for _ in range(100)}
    }
    edges = collect_sorted(
        link_fingerprints(
            make_df(spark, "value long", [(value,) for value in fingerprints]),
            2,
            bucket_rows=12,
        )
    )
    components = plain.cluster_by_hamming_distance(fingerprints, 2)
    assert (
        plain.connected_components(fingerprints, edges) == components
        and 100 < len(set(components.values())) < len(fingerprints) - 50
    )
    assert len(edges) < 2 * len(fingerprints)


@pytest.mark.usefixtures("as_at_scale")
def test_near_duplicate_groups_match_all_pairs_reference(spark):
    rng = random.Random(5)
    words = generate_text(1, 600).split()
    edited_texts = []
    for step in range(40):
        words[rng.randrange(600)] = f"edit{step}"
        edited_texts.append(" ".join(words))
    texts = [
        *EDGE_CASE_TEXTS,
        "ONE",
        "a b",
        "A\tb",
        "a b c d",
        "a b c d e",
        "É",
        "é",
        generate_text(2, 60_000),
        *edited_texts,
    ]
    rows = enumerate_texts(texts + [generate_text(3, 80)] * 30)
    fingerprints = {doc_id: plain.simhash(text) for doc_id, text in rows}
    components = plain.cluster_by_hamming_distance(fingerprints, 4)
    assert any(
        (fingerprints[doc_id] ^ fingerprints[component_id]).bit_count() > 4
        for doc_id, component_id in components.items()
    )
    actual = collect_sorted(
        find_near_duplicate_groups(make_documents_df(spark, rows)),
        "doc_id",
        "fingerprint",
        "component_id",
        "is_first",
    )
    assert [
        (doc_id, fingerprint % 2**64, *rest) for doc_id, fingerprint, *rest in actual
    ] == [
        (doc_id, fingerprints[doc_id], components[doc_id], components[doc_id] == doc_id)
        for doc_id in fingerprints
    ]


def test_keeps_one_row_per_group_with_duplicate_rows_and_null_or_duplicate_ids(spark):
    a, b, c, d = (generate_text(seed, 60) for seed in range(4))
    expected = [(None, c), (1, None), (5, a), (7, b), (7, d)]
    docs_df = make_documents_df(
        spark, [*expected, (None, a), (None, c), (2, ""), (5, a), (6, a.upper())]
    )
    assert collect_sorted(drop_near_duplicates(docs_df)) == collect_sorted(
        make_documents_df(spark, expected)
    )


@pytest.mark.parametrize(("rows", "distance"), [([], 4), ([(1, "a"), (2, "a")], 0)])
def test_drop_near_duplicates_handles_empty_input_and_zero_distance(
    spark, rows, distance
):
    assert (
        collect_sorted(
            drop_near_duplicates(make_documents_df(spark, rows), max_distance=distance),
            "doc_id",
            "text",
        )
        == rows[:1]
    )
