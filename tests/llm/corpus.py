"""Synthetic documents for testing the corpus operators."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Column names that collide with columns the operators create.
CONFLICTING_COLUMNS = (
    "key tag node size count score start end kind spans chains copy copies weight target taken "
    "toxic label component_id n_words features held_out"
).split()

NULL_TEXT, EMPTY_TEXT, BLANK_TEXT, LONG_TEXT, LONG_WORD, REPEATED_ROW = range(1, 7)


def words(seed: int, count: int) -> list[str]:
    """Generate random words. Different seeds almost never share a sequence of words."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("ghijklmnopqrstuvw", k=rng.randint(3, 7)))
        for _ in range(count)
    ]


def random_text(seed: int, count: int) -> str:
    """Generate a text of ``count`` random words."""
    return " ".join(words(seed, count))


def apply_random_edits(original: list[str], seed: int, n_edits: int) -> list[str]:
    """Return a copy of the words with up to ``n_edits`` replacements, insertions or deletions."""
    rng, result = random.Random(seed), list(original)
    for word in words(-seed - 1, n_edits):
        pos = rng.randrange(len(result))
        result[pos : pos + rng.choice([0, 1, 1])] = rng.choice([[], [word], [word]])
    return result


def split(text: str | None, word_pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    """Tokenize the text into words, lowercasing only ASCII letters."""
    return re.findall(word_pattern, (text or "").encode().lower().decode())


def documents(
    spark: SparkSession, texts: list[str | None], n_partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    rows = [(i, text, "en", "web", len(text or "")) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS_SCHEMA).coalesce(n_partitions)


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Create a DataFrame of edge-case documents.

    Covers nulls in every document column, empty and very long texts, a duplicate row and
    conflicting column names.
    """
    duplicate_row = (REPEATED_ROW, random_text(2, 80), "en", "web", 1)
    rows = [
        (None, random_text(0, 80), "en", "web", 1),
        (NULL_TEXT, None, None, None, None),
        (EMPTY_TEXT, "", "", "", 0),
        (BLANK_TEXT, " \t\n", "en", "web", 3),
        (LONG_TEXT, random_text(1, 400_000), "en", None, 1),
        (LONG_WORD, "x" * 300_000, None, "web", 1),
        duplicate_row,
        duplicate_row,
    ]
    return spark.createDataFrame(rows, DOCUMENTS_SCHEMA).withColumns(
        {n: F.lit("x") for n in CONFLICTING_COLUMNS}
    )


EDGE_CASE_IDS = [(doc_id,) for doc_id in (*range(1, 7), REPEATED_ROW)]
