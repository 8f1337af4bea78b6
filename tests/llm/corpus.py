"""Small synthetic corpora and reference implementations for testing the operators."""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Column names that the operators use internally.
CONFLICTING_COLUMNS = [
    "id",
    "start",
    "score",
    "spans",
    "size",
    "shingle",
    "bucket",
    "toxic",
    "findings",
    "count",
    "_salt",
]


def generate_words(seed: int, word_count: int) -> list[str]:
    """Generate random words, varied enough that no two texts share a phrase by chance."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghiklmnoprstué", k=rng.randint(2, 11)))
        for _ in range(word_count)
    ]


def replace_words(words: list[str], *positions: int) -> list[str]:
    return [
        f"edit{position}" if position in positions else word
        for position, word in enumerate(words)
    ]


def tokenize_on_whitespace(text: str | None) -> list[bytes]:
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())


def make_edge_case_rows() -> list[tuple]:
    """Return rows with null, empty, blank, non-ASCII and very long texts, and null, duplicate and boundary ids."""
    return [
        (-1, None),
        (-2, ""),
        (-3, " \t\r\n"),
        (-4, "ÉCOLE\u00a0Straße 漢字 😀\x00 end"),
        (-5, " ".join(generate_words(-5, 60_000))),
        (-6, "twice the same row"),
        (-6, "twice the same row"),
        (-7, "a lesser text"),
        (-7, "the greater text"),
        (None, "a text without an id"),
        (-(2**63), "the smallest id"),
        (2**63 - 1, "the greatest id"),
    ]


def get_texts_by_id(rows: list[tuple]) -> dict[int, str]:
    """Map each non-null id to its text, keeping the lexicographically greatest text for duplicate ids."""
    return dict(
        sorted((doc_id, text or "") for doc_id, text, *_ in rows if doc_id is not None)
    )


def make_documents_df(
    spark: SparkSession, rows: list[tuple], partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from (id, text[, source]) rows, with extra columns whose names conflict or need quoting."""
    schema = pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    )
    df = spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )
    extra_columns = [
        *(f"'other' AS {name}" for name in CONFLICTING_COLUMNS),
        "map('a', 1) AS `meta.data`",
    ]
    return df.coalesce(partitions).selectExpr("*", *extra_columns)
