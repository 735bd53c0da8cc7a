"""Readers for the vocabulary files of public tokenizers. Files are read on the driver and shipped with the tasks."""

import base64
import json
import os
from pathlib import Path
from typing import NamedTuple

import sentencepiece

# The pre-tokenization regex of byte-level BPE tokenizers. Merges apply only within a pre-token.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


class BpeModel(NamedTuple):
    """A byte-level BPE model: its merge pairs in priority order and its special token strings."""

    merges: list[tuple[bytes, bytes]]
    special_strings: list[str]


def resolve_vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of ``name`` in ``folder``, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a ``.tiktoken`` file as a mapping from token to rank, which is also the token id."""
    lines = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(f"{path} lacks a token for some byte")
    return ranks


def read_bpe_model(path: str) -> BpeModel:
    """Read the model from a ``tokenizer.json``, which must be byte-level BPE with no options that alter the text."""
    config = json.loads(Path(path).read_bytes())
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    unsupported = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    unsupported += map(
        model.get,
        ["dropout", "ignore_merges", "continuing_subword_prefix", "end_of_word_suffix"],
    )
    unsupported += [
        token[flag]
        for token in added_tokens
        for flag in ("single_word", "lstrip", "rstrip")
    ]
    if (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel") or any(
        unsupported
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")

    # The file stores visible Latin-1 bytes as themselves and maps the rest to consecutive code points from U+0100.
    invisible_bytes = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    byte_decoder = dict(enumerate(invisible_bytes, start=0x100))
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    merges = [
        tuple(side.translate(byte_decoder).encode("latin-1") for side in pair)
        for pair in pairs
    ]
    return BpeModel(merges, [token["content"] for token in added_tokens])


def read_pieces(path: str) -> list[bytes]:
    """Read the text pieces of a SentencePiece model, replacing the word-start marker with a space."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    non_text_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    piece_ids = [
        i
        for i in range(model.get_piece_size())
        if not any(check(i) for check in non_text_checks)
    ]
    return [model.id_to_piece(i).replace("▁", " ").encode() for i in piece_ids]
