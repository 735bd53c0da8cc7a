"""Pre-tokenization for byte-level BPE: split text into the pre-tokens within which merges are applied.

The letter and number classes in a split pattern depend on the Unicode version. tiktoken and tokenizers use Unicode
16.0 and treat newer characters as punctuation. The ``regex`` package supports a later version, so those characters
are masked before matching.
"""

import re
from collections.abc import Callable

import regex

# Code points of the letters and numbers added after Unicode 16.0.
POST_UNICODE_16_LETTERS = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
    10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DF1 16EA0-16EB8 16EBB-16ED3 16FF2-16FF3 187F8-187FF 18CD6-18CDA
    18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96
    1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD
    323B0-33479 3D000-3FC3F
"""
POST_UNICODE_16_NUMBERS = "11DE0-11DE9 1246F 12475-1247F 12550-12686 16FF4-16FF6"

# A code point that Unicode will never assign.
NONCHARACTER = "\uffff"

# Character classes that can be expanded for the faster ``re`` module, and the syntax that both engines treat identically.
_CHAR_CLASS_PATTERN = r"\\p\{[LN]\}|\\[sS]"
_SIMPLE_SYNTAX_PATTERN = rf"(?:{_CHAR_CLASS_PATTERN}|\(\?[:=!]|\[\^?(?:{_CHAR_CLASS_PATTERN})+\]|[a-z' |?+)])*"


def build_pre_tokenizer(pattern: str) -> Callable[[str], list[str]]:
    """Return a function that finds all matches of ``pattern`` under Unicode 16.0. Capturing groups are not supported."""
    compiled = regex.compile(pattern)
    ranges = re.sub(
        r"\s*(\w+)\s*",
        lambda match: chr(int(match[1], 16)),
        POST_UNICODE_16_LETTERS + POST_UNICODE_16_NUMBERS,
    )
    # The first character class rejects most characters cheaply, before the long class is checked.
    post_unicode_16_pattern = re.compile(rf"[^\x00-\xff](?<=[{ranges}])")

    bmp_pattern = _compile_bmp_pattern(pattern, post_unicode_16_pattern)

    def pre_tokenize(text: str) -> list[str]:
        if bmp_pattern and len(text.encode("utf-16-le", "surrogatepass")) == 2 * len(
            text
        ):
            return bmp_pattern.findall(text)
        if text.isascii() or not post_unicode_16_pattern.search(text):
            return compiled.findall(text)
        return [
            text[match.start() : match.end()]
            for match in compiled.finditer(
                post_unicode_16_pattern.sub(NONCHARACTER, text)
            )
        ]

    return pre_tokenize


def _compile_bmp_pattern(
    pattern: str, post_unicode_16_pattern: re.Pattern
) -> re.Pattern | None:
    """Compile ``pattern`` for Basic Multilingual Plane text, where each character class is a single bitmap lookup.

    Return None if the pattern uses unsupported syntax.
    """
    if not re.fullmatch(_SIMPLE_SYNTAX_PATTERN, pattern):
        return None
    bmp_chars = post_unicode_16_pattern.sub(
        NONCHARACTER, "".join(map(chr, range(1 << 16)))
    )

    def expand_char_class(class_match: re.Match) -> str:
        runs = regex.finditer(f"{class_match[0]}+", bmp_chars)
        return (
            "["
            + "".join(rf"\u{run.start():04x}-\u{run.end() - 1:04x}" for run in runs)
            + "]"
        )

    return re.compile(
        re.sub(rf"\[[^\]]+\]|{_CHAR_CLASS_PATTERN}", expand_char_class, pattern)
    )
