"""Synthetic test corpora and reference implementations of word splitting and shingling."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.building import make_df

# Names of the operators' output and intermediate columns, plus some that are hard to quote.
CONFLICTING_COLUMNS = """score fingerprint component_id n_words n_removed windows size key copies target words quality carried row
    given place lang_pred has_letter host path rule verdict ids n_tokens owner leaf learns row_id _slot _group
    text_sketch shard block rank permutation version a.b back`tick""".split()

LONG_TEXT = " ".join(f"w{i * i % 70_001}" for i in range(200_000))
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  WORDS\n",
    "nul\x00byte no\u00a0break É é 漢字 🙂 ok",
    "a " * 300,
]


def split(text: str | None, lower: bool = False) -> list[bytes]:
    data = (text or "").encode()
    return (data.lower() if lower else data).split()


def shingles(text: str | None, length: int) -> list[bytes]:
    words = split(text, lower=True)
    return [
        b" ".join(words[i : i + length])
        for i in range(max(len(words) - length, 0) + 1)
        if words
    ]


def random_text(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Build a multi-partition DataFrame of texts with sequential doc IDs starting at 0."""
    return make_df(
        spark, list(enumerate(texts)), "doc_id long, text string"
    ).repartition(3)


def with_conflicting_columns(rows: DataFrame) -> DataFrame:
    return rows.select("*", *(lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def by_id(rows: DataFrame, key: str = "doc_id") -> list[dict]:
    return sorted(
        rows.toArrow().to_pylist(), key=lambda row: (row[key] is None, row[key] or 0)
    )
