"""Structural text statistics used by the quality operators."""

import string

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from leadline.llm.words import TokenizedTexts

REPEAT_WINDOW = 3

# Maps each character-count statistic to the characters it counts.
COUNTED_CHARACTERS = {
    "n_symbols": "#*$%&|<>",
    "n_capitals": string.ascii_uppercase,
    "n_digits": string.digits,
    "n_exclamations": "!",
    "n_stops": ".?",
}

STATISTIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    *COUNTED_CHARACTERS,
]


def compute_text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the ``STATISTIC_COLUMNS`` for each text.

    ``word_chars`` counts the code points in words. ``n_lines`` counts the non-blank lines, and ``n_dup_lines`` those
    that duplicate an earlier line. ``n_repeat_words`` counts the words covered by any word trigram that occurs more
    than once in the text.
    """
    words = TokenizedTexts(texts)
    data = np.frombuffer(b"".join(texts.cast(pa.binary()).to_pylist()), np.uint8)
    bin_idx = np.repeat(256 * np.arange(len(texts)), pc.binary_length(texts)) + data
    byte_counts = np.bincount(bin_idx, minlength=256 * len(texts)).reshape(-1, 256)

    def count_chars(characters: str) -> np.ndarray:
        return byte_counts[:, list(characters.encode())].sum(axis=1)

    return {
        "n_words": words.counts,
        "word_chars": pc.utf8_length(texts).to_numpy() - count_chars(string.whitespace),
        "n_repeat_words": _count_repeated_words(words),
        **_count_lines(texts),
        **{
            name: count_chars(characters)
            for name, characters in COUNTED_CHARACTERS.items()
        },
    }


def _count_lines(texts: pa.Array) -> dict[str, np.ndarray]:
    lines = pc.split_pattern(texts, "\n")
    has_word = pc.not_equal(pc.ascii_trim_whitespace(lines.flatten()), "")
    text_idx = pc.list_parent_indices(lines).filter(has_word).to_numpy()
    line_ids = lines.flatten().filter(has_word).dictionary_encode().indices.to_numpy()
    is_duplicate = (
        pd.Series(text_idx * len(line_ids) + line_ids).duplicated().to_numpy()
    )
    return {
        "n_lines": np.bincount(text_idx, minlength=len(texts)),
        "n_dup_lines": np.bincount(text_idx[is_duplicate], minlength=len(texts)),
    }


def _count_repeated_words(words: TokenizedTexts) -> np.ndarray:
    """Count the words in repeated windows. Windows are factorized word by word, not hashed, so ids never collide."""
    word_ids = words.strings.dictionary_encode().indices.to_numpy()
    starts = words.window_starts(REPEAT_WINDOW)
    window_ids = words.owner[starts]
    for step in range(REPEAT_WINDOW):
        window_ids, _ = pd.factorize(
            window_ids * len(word_ids) + word_ids[starts + step]
        )
    covered = np.zeros(len(word_ids), bool)
    covered[
        starts[np.bincount(window_ids)[window_ids] > 1, None] + np.arange(REPEAT_WINDOW)
    ] = True
    return np.bincount(words.owner[covered], minlength=len(words.counts))
