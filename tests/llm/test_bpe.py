import heapq
import random
from functools import cache
from itertools import product

from hypothesis import given, settings
from hypothesis import strategies as st

from leadline.llm import bpe
from leadline.llm.batches import BatchCache
from leadline.llm.queries import BPE_RANKS_FILE
from leadline.llm.rank_queue import RankQueue
from leadline.llm.vocabularies import read_ranks, resolve_vocabulary_path
from tests.helpers import make_df, sort_rows, collect_sorted
from tests.llm import plain
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    enumerate_texts,
    generate_text,
)


@cache
def encoder() -> bpe.Encoder:
    return bpe.Encoder(read_ranks(resolve_vocabulary_path(BPE_RANKS_FILE)))


def test_rank_queue_matches_heapq_with_pushes_during_drain():
    rng = random.Random(1)
    queue = RankQueue(300_000)
    heap = []

    def push_random_entry():
        entry = rng.choice(
            [0, 63, 64, 4095, 4096, 299_999, rng.randrange(300_000)]
        ), rng.randrange(50)
        queue.push(*entry)
        heapq.heappush(heap, entry)

    for _ in range(500):
        push_random_entry()
    for entry in queue.drain():
        assert entry == heapq.heappop(heap)
        if rng.random() < 0.8:
            push_random_entry()
    assert not heap


@settings(deadline=None, derandomize=True, max_examples=300)
@given(st.lists(st.text() | st.text(" \n'aelrstv0."), max_size=4))
def test_encoding_matches_tiktoken_on_arbitrary_text(texts):
    assert encoder().encode(texts).to_pylist() == [
        plain.library_encoding().encode_ordinary(text) for text in texts
    ]


def test_merges_follow_rank_order_when_longer_tokens_have_lower_ranks():
    rng = random.Random(2)
    for _ in range(30):
        tokens = rng.sample(
            [
                bytes(token)
                for size in (2, 3, 4, 5)
                for token in product(b"ab", repeat=size)
            ],
            35,
        )
        ranks = {
            token: rank
            for rank, token in enumerate(
                [*(bytes([byte]) for byte in range(256)), *tokens]
            )
        }
        texts = ["".join(rng.choices("ab", k=rng.randrange(30))) for _ in range(40)]
        expected = list(map(plain.make_tiktoken_encoding(ranks).encode_ordinary, texts))
        assert bpe.Encoder(ranks).encode(texts).to_pylist() == expected


def test_full_cache_resets_without_changing_results():
    misses = []
    batch_cache = BatchCache(
        lambda words: misses.extend(words) or [word.upper().encode() for word in words],
        capacity=400,
    )
    results = [
        batch_cache.joined([list(letters), []]) for letters in ("aba", "bac", "a")
    ]
    assert results == [[b"ABA", b""], [b"BAC", b""], [b"A", b""]] and sorted(
        misses
    ) == ["a", "a", "b", "c"]


def test_edge_cases_and_very_long_pre_tokens_round_trip(spark):
    long_word = "".join(filter(str.isalpha, generate_text(3, 30_000)))
    rows = [
        *enumerate_texts(
            [*EDGE_CASE_TEXTS, long_word, "a" * 100_001, generate_text(4, 200_000)]
        ),
        (None, "no id"),
        (3, "one"),
    ]
    path = resolve_vocabulary_path(BPE_RANKS_FILE)
    expected = sort_rows(
        (
            doc_id,
            plain.library_encoding().encode_ordinary(text or ""),
            (text or "").encode(),
        )
        for doc_id, text in rows
    )
    single_pass_df = bpe.encode(make_documents_df(spark, rows), path, round_trip=True)
    two_pass_df = bpe.decode(bpe.encode(make_documents_df(spark, rows), path), path)
    for result_df in (single_pass_df, two_pass_df):
        assert collect_sorted(result_df, "doc_id", "token_ids", "decoded") == expected


def test_decode_returns_null_for_unknown_ids_and_handles_empty_input(spark):
    path, (token_id,) = resolve_vocabulary_path(
        BPE_RANKS_FILE
    ), plain.library_encoding().encode_ordinary("a")
    rows = enumerate_texts([[token_id], [], None, [token_id, None], [-1], [10**6]])
    decoded_df = bpe.decode(
        make_df(spark, "decoded long, token_ids array<int>", rows), path
    )
    assert [row.decoded for row in decoded_df.collect()] == [
        b"a",
        b"",
        None,
        None,
        None,
        None,
    ]
    assert bpe.decode(bpe.encode(make_documents_df(spark, []), path), path).count() == 0
