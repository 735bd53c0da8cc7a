"""Small synthetic corpora for the tests."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.helpers import make_df

# Column names that the operators use internally, plus some that require quoting.
CONFLICTING_COLUMN_NAMES = [
    *(
        "doc_key",
        "row",
        "words",
        "start",
        "end",
        "count",
        "label",
        "kept",
        "score",
        "fingerprint",
        "n_words",
    ),
    *(
        "token_ids",
        "item_id",
        "stratum",
        "quality",
        "cuts",
        "part",
        "said",
        "file",
        "match",
        "a.b",
        "two words",
    ),
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "It's 'RE we'll  they've\n\n  x\u00a0y\u2003z \x1c\x85 end  ",
    "Größe ÉTÉ 東京 \U0001f680\U0001f3fd e\u0301 ٣½ \x00 <|endoftext|> #*$%&|<>",
]


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences of random pseudo-words, varied enough that no long sequence repeats."""
    rng = random.Random(seed)
    syllables = [
        "ka",
        "lo",
        "mi",
        "ren",
        "tu",
        "sha",
        "vel",
        "or",
        "din",
        "pe",
        "as",
        "th",
    ]
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ". ", ".\n"]) for word in words
    ).strip()


def make_documents_df(
    spark: SparkSession, rows: list[tuple], extra_ddl: str = ""
) -> DataFrame:
    """Build a DataFrame of ``doc_id``, ``text`` and the ``extra_ddl`` columns, plus columns with conflicting names."""
    return add_conflicting_columns(
        make_df(spark, f"doc_id long, text string{extra_ddl}", rows)
    )


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *[
            lit(name).alias(name)
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        ],
    )


def enumerate_texts(texts: list[str | None]) -> list[tuple]:
    return list(enumerate(texts))
