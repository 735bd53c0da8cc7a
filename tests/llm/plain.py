"""Reference implementations of the operators, using plain Python or the upstream tokenizer libraries."""

import base64
import hashlib
import re
from collections import Counter, defaultdict
from functools import cache
from itertools import combinations
from pathlib import Path

import tiktoken
import xxhash
from tokenizers import Tokenizer

from leadline.llm.queries import COUNTING_TOKENIZER_FILE, BPE_RANKS_FILE
from leadline.llm.vocabularies import SPLIT_PATTERN, resolve_vocabulary_path


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def word_ngrams(words: list[str], size: int) -> list[tuple]:
    return [
        tuple(words[start : start + size]) for start in range(len(words) - size + 1)
    ]


def compute_contamination(
    docs: list[tuple], benchmark_items: list[tuple], ngram_size: int = 10
) -> list[tuple]:
    """Return (id, word count, contaminated word count, matching item ids) for each (id, text) document."""

    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))

    items_by_ngram = defaultdict(set)
    for item_id, text in benchmark_items:
        if words := tokenize(text):
            for ngram in word_ngrams(words, min(ngram_size, len(words))):
                items_by_ngram[ngram].add(item_id)
    sizes = set(map(len, items_by_ngram))
    rows = []
    for doc_id, text in docs:
        words = tokenize(text)
        matched_positions = set()
        item_ids = set()
        for size in sizes:
            for start, ngram in enumerate(word_ngrams(words, size)):
                if ngram in items_by_ngram:
                    matched_positions.update(range(start, start + size))
                    item_ids |= items_by_ngram[ngram]
        rows.append(
            (doc_id, len(words), len(matched_positions), sorted(item_ids - {None}))
        )
    return rows


def remove_duplicate_spans(docs: list[tuple], ngram_size: int = 20) -> dict:
    """Return the words left in each (id, text) document after span deduplication. ``docs`` must be sorted by id."""
    seen, deduplicated = set(), {}
    for doc_id, text in docs:
        words, removed = words_of(text), set()
        for start, ngram in enumerate(word_ngrams(words, ngram_size)):
            if ngram in seen:
                removed.update(range(start, start + ngram_size))
            seen.add(ngram)
        deduplicated[doc_id] = [
            word for position, word in enumerate(words) if position not in removed
        ]
    return deduplicated


def compute_base_statistics(text: str | None) -> tuple:
    """Count words, word characters, symbols, duplicate lines and words in repeated trigrams."""
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = word_ngrams(words, 3)
    counts = Counter(trigrams)
    repeated = {
        start + offset
        for start, ngram in enumerate(trigrams)
        if counts[ngram] > 1
        for offset in range(3)
    }
    symbol_count = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def simhash(text: str | None, shingle_size: int = 4) -> int:
    words = words_of(lower_ascii(text))
    shingles = word_ngrams(words, min(shingle_size, len(words))) if words else []
    hashes = [
        f"{xxhash.xxh64_intdigest(' '.join(shingle).encode(), seed=42):064b}"
        for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(bits)] for bits in zip(*hashes)), 2
    )


def compute_statistics(text: str) -> dict[str, int]:
    base = zip(
        ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"],
        compute_base_statistics(text),
    )
    patterns = {
        "n_capitals": "[A-Z]",
        "n_digits": "[0-9]",
        "n_exclamations": "!",
        "n_stops": "[.?]",
    }
    pattern_counts = {
        name: len(re.findall(pattern, text)) for name, pattern in patterns.items()
    }
    return (
        dict(base)
        | pattern_counts
        | {"n_lines": sum(map(any, map(words_of, text.split("\n"))))}
    )


def render_perspectives(
    turns: list[tuple],
) -> dict[tuple, tuple[str, list[tuple[int, int]]]]:
    """Return the full rendered text and the trainable spans for each dialogue and perspective."""
    dialogues, samples = defaultdict(set), {}
    for conv_id, turn, speaker, text in turns:
        dialogues[conv_id].add(
            (
                turn is None,
                turn,
                speaker is not None,
                speaker,
                sha256(text or ""),
                text or "",
            )
        )
    for conv_id, messages in dialogues.items():
        for perspective in {turn[3] for turn in messages} - {None, "system"} or [None]:
            rendered, spans = "", []
            for *_, speaker, _, text in sorted(messages):
                is_assistant = speaker is not None and speaker == perspective
                name = re.sub(
                    r"[%<\s]",
                    lambda match: f"%{ord(match[0]):02X}",
                    speaker or "",
                    flags=re.ASCII,
                )
                role = (
                    "assistant"
                    if is_assistant
                    else {"system": "system", None: "user"}.get(
                        speaker, f"user name={name}"
                    )
                )
                rendered += f"<|im_start|>{role}\n"
                body = re.sub(r"<\|(im_start|im_end)\|>", r"[\1]", text) + "<|im_end|>"
                spans += [(len(rendered), len(rendered) + len(body))] * is_assistant
                rendered += f"{body}\n"
            samples[conv_id, perspective] = rendered, spans
    return samples


def concat_messages(messages: list) -> dict[tuple, tuple[str, list[tuple[int, int]]]]:
    """Concatenate per-message rows into the ``render_perspectives`` format, asserting that offsets are contiguous."""
    samples = {}
    for row in sorted(messages, key=lambda row: row.start):
        rendered, spans = samples.get((row.conv_id, row.perspective), ("", []))
        assert row.start == len(rendered)
        samples[row.conv_id, row.perspective] = (
            rendered + row.text,
            spans + [row[-2:]] * row.trainable,
        )
    return samples


def connected_components(nodes, edges) -> dict:
    neighbours = defaultdict(set)
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    component_ids = {}
    for root in sorted(nodes):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack += neighbours[node]
    return component_ids


def cluster_by_hamming_distance(fingerprints: dict, max_distance: int) -> dict:
    """Map each key to the smallest key in its near-duplicate cluster, comparing all pairs of fingerprints."""
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_distance
    ]
    return connected_components(fingerprints, edges)


def make_tiktoken_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@cache
def library_encoding() -> tiktoken.Encoding:
    lines = map(
        bytes.split,
        Path(resolve_vocabulary_path(BPE_RANKS_FILE)).read_bytes().splitlines(),
    )
    return make_tiktoken_encoding(
        {base64.b64decode(token): int(rank) for token, rank in lines}
    )


@cache
def library_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(resolve_vocabulary_path(COUNTING_TOKENIZER_FILE))


def count_reference_tokens(text: str | None) -> int:
    return len(library_tokenizer().encode(text or "", add_special_tokens=False))
