"""Exact token counts for every prefix of a text, by dynamic programming.

A token sequence is the BPE encoding of its bytes if and only if the same holds for each adjacent pair (Berglund
and van der Merwe, "Formalizing BPE Tokenization", 2023). So of the tokens that end at a position, exactly one is
compatible with the last token of the preceding prefix, and ``count[end] = count[end - len(token)] + 1``. One pass
fills the table, after which truncation and token budget queries are lookups.

Truncating a text's *tokens* is not equivalent: a prefix that ends mid-word can need more tokens than the whole
word. The table holds the token count of each prefix when encoded on its own.
"""

from array import array
from collections.abc import Sequence
from math import inf
from operator import sub

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_max, greatest, least, lit, size, transform, when

from leadline.llm.batches import ScalarCache, to_list_array, map_texts, cache_per_worker
from leadline.llm.documents import select_keyed_texts
from leadline.llm.pre_tokens import build_pre_tokenizer
from leadline.llm.vocabularies import SPLIT_PATTERN, BpeModel, read_bpe_model

# A unit is a pre-token plus any longer whitespace run before it. Truncating inside a unit never changes earlier ones.
UNIT_PATTERN = rf"(?:(?=\s\s)\s+?(?= ?\S))?(?:{SPLIT_PATTERN})"

# Pre-tokens that split into an apostrophe and a letter when their last character is truncated.
LONG_CONTRACTIONS = {"'re", "'ve", "'ll"}


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    budgets: Sequence[int] = (),
    keep_table: bool = False,
) -> DataFrame:
    """Return ``doc_id``, ``doc_key``, and the full text's ``n_bytes`` and ``n_tokens`` for each input row.

    ``fitting_chars`` holds, for each of the ``budgets``, the length of the longest prefix with at most that many
    tokens. With ``keep_table``, entry ``n`` of ``prefix_tokens`` is the count for the first ``n`` characters, for
    later use by ``tokens_in_prefix`` and ``longest_prefix_within``. A special token in the text counts as one
    token, and no special tokens are added. Null and empty texts have 0 tokens. No shuffle is needed.
    Other columns are ignored, and empty input gives an empty result.
    """
    if any(budget < 0 for budget in budgets):
        raise ValueError("A budget cannot be negative")
    model = read_bpe_model(tokenizer_path)

    def build_processor():
        counter = PrefixCounter(model)

        def process_batch(batch: pa.RecordBatch) -> dict:
            tables = [counter.table(text) for text in batch["text"].to_pylist()]
            return {
                "n_bytes": pc.binary_length(batch["text"]),
                "n_tokens": [table[-1] for table in tables],
                "fitting_chars": [
                    [np.flatnonzero(table <= budget)[-1] for budget in budgets]
                    for table in tables
                ],
                "prefix_tokens": (
                    to_list_array(np.concatenate(tables), list(map(len, tables)))
                    if keep_table
                    else None
                ),
            }

        return process_batch

    schema = (
        "n_bytes long, n_tokens long, fitting_chars array<int>"
        + ", prefix_tokens array<int>" * keep_table
    )
    token_counts = map_texts(
        select_keyed_texts(docs),
        schema,
        cache_per_worker(docs.sparkSession, build_processor),
    )
    return token_counts.select("doc_key.doc_id", "*")


def tokens_in_prefix(prefix_tokens: Column, chars: Column | int) -> Column:
    """Look up the token count of the first ``chars`` characters in a stored table, clamping out-of-range lengths."""
    return prefix_tokens[greatest(lit(0), least(lit(chars), size(prefix_tokens) - 1))]


def longest_prefix_within(prefix_tokens: Column, budget: Column | int) -> Column:
    """Look up how many characters fit in ``budget`` tokens in a stored table. Null for a negative or null budget."""
    return array_max(
        transform(prefix_tokens, lambda tokens, chars: when(tokens <= budget, chars))
    )


class PrefixCounter:
    """Counts BPE tokens for every prefix of a text. Internal token ids are the 256 bytes, then the merges in order."""

    def __init__(self, model: BpeModel):
        self._halves: list[tuple[int, int] | None] = [None] * 256
        self._merged: dict[tuple[int, int], int] = {}
        token_ids = {bytes([byte]): byte for byte in range(256)}
        for left, right in model.merges:
            pair = token_ids.get(left), token_ids.get(right)
            # Skip unreachable merges, whose two tokens can never be adjacent.
            if None not in pair and self._stay_apart(*pair):
                token_ids[left + right] = self._merged[pair] = len(self._halves)
                self._halves.append(pair)
        self._endings = ahocorasick.Automaton()
        for token, token_id in token_ids.items():
            self._endings.add_word(token.decode("latin-1"), (token_id, len(token)))
        self._endings.make_automaton()

        self._units = build_pre_tokenizer(UNIT_PATTERN)
        self._pre_tokens = build_pre_tokenizer(SPLIT_PATTERN)
        self._indent = regex.compile(r"\s\s+").match
        self._special = (
            regex.compile(r"(\L<any>)", any=model.special_strings)
            if model.special_strings
            else None
        )
        self._memo = ScalarCache(self._steps)

    def table(self, text: str) -> np.ndarray:
        """Return the token count of ``text[:n]`` for every ``n`` from 0 to ``len(text)``."""
        *segments, tail = self._special.split(text) if self._special else [text]
        parts, total = [], 0
        for ordinary, special in zip(segments[::2], segments[1::2]):
            # An incomplete special token is encoded as ordinary text.
            parts.append(total + self._ordinary_table(ordinary + special[:-1]))
            total = parts[-1][len(ordinary)] + 1
        return np.concatenate([*parts, total + self._ordinary_table(tail)])

    def _ordinary_table(self, text: str) -> np.ndarray:
        deltas = b"".join(map(self._memo.__getitem__, self._units(text)))
        return np.cumsum(np.frombuffer(bytes(4) + deltas, np.int32), dtype=np.int32)

    def _steps(self, unit: str) -> bytes:
        """Return the token count delta for each character of ``unit``, as packed 32-bit integers."""
        if indent := self._indent(unit):
            counts = [0]
            for pre_token in self._pre_tokens(unit):
                counts += [counts[-1] + count for count in self._counts(pre_token)[1:]]
            # Trailing whitespace is a single pre-token, regardless of how it would be split before a word.
            counts[: indent.end() + 1] = self._counts(indent.group())
        else:
            counts = self._counts(unit)
        return array("i", map(sub, counts[1:], counts)).tobytes()

    def _counts(self, pre_token: str) -> list[int]:
        """Return the token count for every prefix of one pre-token, including the empty prefix."""
        data = pre_token.encode()
        counts = [0]
        last_tokens = [None]
        next_position = 0
        for position, (token, length) in self._endings.iter(data.decode("latin-1")):
            if position == next_position:
                start = position + 1 - length
                if not start or self._stay_apart(last_tokens[start], token):
                    counts.append(counts[start] + 1)
                    last_tokens.append(token)
                    next_position += 1
        if pre_token in LONG_CONTRACTIONS:
            counts[2] = 2
        if len(data) == len(pre_token):
            return counts
        return [
            count for count, byte in zip(counts, data + b"\0") if byte & 0xC0 != 0x80
        ]

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return whether BPE produces this same token pair from the two tokens' concatenated bytes.

        Their merges are undone in reverse order. At each step, the two tokens at the boundary must not have a merge
        that takes priority over the merges that consume them; ties go to the leftmost merge.
        """
        rank_limit = inf
        while self._merged.get((left, right), inf) >= rank_limit:
            if left < 256 and right < 256:
                return True
            if left > right:
                rank_limit, left = left, self._halves[left][1]
            else:
                rank_limit = right + 1
                right = self._halves[right][0]
        return False
