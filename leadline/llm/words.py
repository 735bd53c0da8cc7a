"""Tokenize a batch of texts into flat arrays of words, splitting on ASCII whitespace."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

WHITESPACE_CHARS = r"\x20\x09-\x0D"
WORD_PATTERN = f"[^{WHITESPACE_CHARS}]+"


class TokenizedTexts:
    """Holds all words in order (``strings``), each word's text index (``owner``) and words per text (``counts``)."""

    def __init__(self, texts: pa.Array):
        tokens = pc.ascii_split_whitespace(texts)
        is_word = pc.not_equal(tokens.flatten(), "")
        self.strings = tokens.flatten().filter(is_word)
        self.owner = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
        self.counts = np.bincount(self.owner, minlength=len(texts))

    def distinct(self) -> tuple[list[str], np.ndarray]:
        """Dictionary-encode the words, returning the distinct words and each word's index into them."""
        encoded = self.strings.dictionary_encode()
        return (
            encoded.dictionary.to_numpy(zero_copy_only=False).tolist(),
            encoded.indices.to_numpy(),
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of every word, deterministic across tasks."""
        distinct, indices = self.distinct()
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, map(str.encode, distinct)),
            np.uint64,
            len(distinct),
        )[indices]

    def window_starts(self, length: int) -> np.ndarray:
        """Return the start position of every window of ``length`` words that lies within a single text."""
        end_text_idx = self.owner[length - 1 :]
        return np.flatnonzero(self.owner[: len(end_text_idx)] == end_text_idx)
