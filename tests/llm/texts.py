"""Synthetic documents for the tests."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from loadcast.llm.corpus import SCHEMAS
from tests.support import make_dataframe, read_input

SYLLABLES = ("ta", "ri", "on", "el", "mu", "ska", "ven", "dor", "i", "qua", "ne", "lö")

# Column names that the operators use internally, for testing name collisions.
CONFLICTING_COLUMNS = (
    "key",
    "count",
    "words",
    "size",
    "kept",
    "fingerprint",
    "label",
    "block",
    "spans",
    "sections",
    "ids",
    "a.b",
)


def generate_text(n_words: int, seed: int, syllables: Sequence[str] = SYLLABLES) -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return (
        "".join(
            word + rng.choices([" ", ". ", ".\n"], [20, 2, 1])[0] for word in words
        ).rstrip(". \n")
        + "."
    )


# Null, empty, blank, tiny, non-Latin and very long texts; duplicate texts, rows and ids; and nulls in every column.
EDGE_CASE_ROWS = [
    (1, None, "en", "a"),
    (2, "", "en", "a"),
    (3, " \t\n\x0b\x0c\r", None, None),
    (4, "One", "en", "a"),
    (5, "Ünï çödé K 漢字 😀 \x00 a\x1fb İ", "fr", "b"),
    (6, generate_text(30_000, 6), "en", "a"),
    (7, "x" * 20_000, "en", "a"),
    (8, generate_text(120, 8), "en", "a"),
    (9, generate_text(120, 8), None, "b"),
    (10, generate_text(90, 10), "en", None),
    (10, generate_text(90, 10), "en", None),
    (10, generate_text(80, 11), "en", "a"),
    (None, generate_text(70, 12), "en", "a"),
    (None, generate_text(60, 13), "en", "a"),
    (-(2**62), "go on and on " * 200, "en", "a"),
]


def make_documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame from rows of id, text and optional language and source, adding all ``CONFLICTING_COLUMNS``."""
    return make_dataframe(spark, rows, SCHEMAS["documents"]).withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMNS}
    )


def read_sample_rows(data_dir: str) -> list[tuple]:
    return [
        tuple(row.values()) for row in read_input(data_dir, "documents").to_pylist()
    ]


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows in the same order as ``collect_sorted_rows``, with nulls first."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )
