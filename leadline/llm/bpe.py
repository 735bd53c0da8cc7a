"""Byte-level BPE encoding and decoding using the merge ranks in a ``.tiktoken`` file.

The bytes of a pre-token form a linked list, and every adjacent pair that forms a token is pushed onto a
``RankQueue``. A merge updates only its two neighbours, so a million-byte pre-token costs about as much per
byte as a short word. Texts are encoded within their input partitions, without a shuffle.
"""

from array import array
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from leadline.llm.batches import (
    BatchCache,
    to_list_array,
    map_texts,
    sizes_to_offsets,
    cache_per_worker,
    split_by_size,
)
from leadline.llm.documents import select_keyed_texts
from leadline.llm.pre_tokens import build_pre_tokenizer
from leadline.llm.rank_queue import RankQueue
from leadline.llm.vocabularies import SPLIT_PATTERN, read_ranks

# Short pre-tokens share the queue in batches of about this many bytes, which amortizes bucket lookups.
SHARED_QUEUE_BYTES = 1 << 16

SENTINEL = -1


def encode(
    docs: DataFrame,
    ranks_path: str,
    pattern: str = SPLIT_PATTERN,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize ``docs``, returning ``doc_id``, ``doc_key`` and the full text's ``token_ids`` for each input row.

    Each match of ``pattern`` is encoded independently, and special token strings are treated as ordinary text. Null
    and empty texts produce no tokens. With ``round_trip``, the same task also decodes the IDs into the binary column
    ``decoded``. Other columns are ignored, and empty input returns an empty result.
    """
    ranks = read_ranks(ranks_path)

    def make_chunk_fn():
        encoder = Encoder(ranks, pattern)
        decoder = Decoder(ranks)

        def encode_chunk(chunk: pa.RecordBatch) -> dict:
            ids = encoder.encode(chunk["text"].to_pylist())
            return (
                {"token_ids": ids, "decoded": decoder.decode(ids)}
                if round_trip
                else {"token_ids": ids}
            )

        return encode_chunk

    output_ddl = (
        "token_ids array<int>, decoded binary" if round_trip else "token_ids array<int>"
    )
    encoded = map_texts(
        select_keyed_texts(docs),
        output_ddl,
        cache_per_worker(docs.sparkSession, make_chunk_fn),
    )
    return encoded.select("doc_key.doc_id", "*")


def decode(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Decode ``token_ids`` into the binary column ``decoded``.

    The bytes may be invalid UTF-8 if the IDs were truncated. The result is null if the array is null or contains
    a null or unknown ID.
    """
    decoder = Decoder(read_ranks(ranks_path))

    @arrow_udf("binary")
    def decode_udf(ids: pa.Array) -> pa.Array:
        return decoder.decode(ids)

    return encoded.withColumn("decoded", decode_udf("token_ids"))


class Encoder:
    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self._ranks = ranks
        self._split = build_pre_tokenizer(pattern)
        self._queue = RankQueue(max(ranks.values()) + 1)
        self._memo = BatchCache(self._encode_pre_tokens)
        self._byte_ranks = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._pair_ranks = np.full((256, 256), SENTINEL, np.int32)
        for token, rank in ranks.items():
            if len(token) == 2:
                self._pair_ranks[tuple(token)] = rank

    def encode(self, texts: list[str]) -> pa.ListArray:
        packed = self._memo.joined([self._split(text) for text in texts])
        return to_list_array(
            np.frombuffer(b"".join(packed), np.int32), [len(ids) // 4 for ids in packed]
        )

    def _encode_pre_tokens(self, pre_tokens: list[str]) -> list[bytes]:
        """Encode each pre-token as packed int32 IDs. A pre-token found in the vocabulary becomes a single token."""
        pieces = [pre_token.encode() for pre_token in pre_tokens]
        in_vocab = {
            piece: array("i", [self._ranks[piece]]).tobytes()
            for piece in pieces
            if piece in self._ranks
        }
        to_merge = [piece for piece in pieces if piece not in in_vocab]
        batch_ranges = split_by_size(
            [len(piece) for piece in to_merge], SHARED_QUEUE_BYTES
        )
        merged = (
            ids
            for start, end in batch_ranges
            for ids in self._merge(to_merge[start:end])
        )
        return [in_vocab.get(piece) or next(merged) for piece in pieces]

    def _merge(self, pieces: list[bytes]) -> list[bytes]:
        """Apply BPE merges within each piece. Pieces are concatenated, and tokens are indexed by their start offset."""
        data = b"".join(pieces)
        byte_values = np.frombuffer(data, np.uint8)
        piece_offsets = sizes_to_offsets([len(piece) for piece in pieces])
        prev_links = np.arange(-1, len(data), dtype=np.int32)
        prev_links[piece_offsets] = SENTINEL
        pairs = np.where(
            prev_links[1:] == SENTINEL,
            SENTINEL,
            self._pair_ranks[byte_values, np.roll(byte_values, -1)],
        ).astype(np.int32)
        tokens = self._byte_ranks[byte_values]

        token_view = memoryview(tokens)
        prev_pos = memoryview(prev_links)
        pair_rank = memoryview(pairs)
        next_pos = memoryview(np.arange(1, len(data) + 1, dtype=np.int32))
        push, get_rank = self._queue.push, self._ranks.get
        for pos in memoryview(np.flatnonzero(pairs != SENTINEL)):
            push(pair_rank[pos], pos)
        for rank, pos in self._queue.drain():
            if pair_rank[pos] != rank:
                continue
            right_pos = next_pos[pos]
            end = next_pos[pos] = next_pos[right_pos]
            token_view[pos] = rank
            token_view[right_pos] = pair_rank[right_pos] = pair_rank[pos] = SENTINEL
            if prev_pos[end] != SENTINEL:
                prev_pos[end] = pos
                pair_rank[pos] = new_rank = get_rank(
                    data[pos : next_pos[end]], SENTINEL
                )
                if new_rank != SENTINEL:
                    push(new_rank, pos)
            if (left_pos := prev_pos[pos]) != SENTINEL:
                pair_rank[left_pos] = new_rank = get_rank(data[left_pos:end], SENTINEL)
                if new_rank != SENTINEL:
                    push(new_rank, left_pos)

        is_token_start = tokens != SENTINEL
        packed = tokens[is_token_start].tobytes()
        return [
            packed[start:end]
            for start, end in pairwise(
                (4 * sizes_to_offsets(is_token_start)[piece_offsets]).tolist()
            )
        ]


class Decoder:
    def __init__(self, ranks: dict[bytes, int]):
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)],
            pa.binary(),
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        flat_ids = ids.flatten()
        in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._tokens))
        )
        token_bytes = to_list_array(
            self._tokens.take(pc.if_else(in_range, flat_ids, None)),
            ids.value_lengths().fill_null(0),
        )
        return pc.if_else(ids.is_valid(), pc.binary_join(token_bytes, b""), None)
