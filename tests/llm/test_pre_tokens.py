import sys

import numpy as np
import pytest

from leadline.llm.bpe import Encoder
from leadline.llm.queries import COUNTING_TOKENIZER_FILE, BPE_RANKS_FILE
from leadline.llm.token_counts import PrefixCounter
from leadline.llm.vocabularies import (
    read_bpe_model,
    read_ranks,
    resolve_vocabulary_path,
)
from tests.llm import plain

# Letters and digits added after Unicode 16.0, in contexts where their character class affects pre-tokenization.
NEW_UNICODE_TEXTS = [
    "\ua7ce's",
    "it\u088f'll do",
    " \U000323b0're here",
    "1\U00011de0'd 2",
    "a  \u0c5c've\n\n\u0c5c",
]


def test_pre_token_boundaries_match_tiktoken_for_every_character():
    """With these ranks, a character merges with the preceding probe if and only if they share a pre-token."""
    probes = "a1!"
    tokens = [bytes([byte]) for byte in range(256)]
    tokens += [probe.encode() + token for probe in probes for token in tokens]
    ranks = {token: rank for rank, token in enumerate(tokens)}
    characters = [
        chr(code_point)
        for code_point in range(sys.maxunicode + 1)
        if not 0xD800 <= code_point <= 0xDFFF
    ]
    for probe in probes:
        text = probe.join(characters)
        actual = Encoder(ranks).encode([text]).flatten().to_numpy()
        assert np.array_equal(
            actual, plain.make_tiktoken_encoding(ranks).encode_ordinary(text)
        )


def test_new_unicode_encoding_matches_tiktoken():
    actual = Encoder(read_ranks(resolve_vocabulary_path(BPE_RANKS_FILE))).encode(
        NEW_UNICODE_TEXTS
    )
    assert actual.to_pylist() == list(
        map(plain.library_encoding().encode_ordinary, NEW_UNICODE_TEXTS)
    )


@pytest.mark.parametrize("text", NEW_UNICODE_TEXTS)
def test_new_unicode_token_counts_match_reference(text):
    prefix_counts = PrefixCounter(
        read_bpe_model(resolve_vocabulary_path(COUNTING_TOKENIZER_FILE))
    ).table(text)
    assert prefix_counts.tolist() == [
        plain.count_reference_tokens(text[:end]) for end in range(len(text) + 1)
    ]
