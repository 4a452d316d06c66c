"""Synthetic documents for the corpus tests."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthline.operators.frames import literal_frame

# Names that the operators use for their intermediate columns.
CONFLICTING_COLUMNS = (
    "row",
    "text_key",
    "term",
    "hash",
    "label",
    "length",
    "rank",
    "weight",
    "first",
    "_salt",
    "a.b",
)


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a multi-partition ``doc_id, text`` DataFrame with extra columns to test for name collisions."""
    return with_conflicting_columns(
        literal_frame(spark, rows, "doc_id long, text string").repartition(3)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def words(num_words: int, seed: object) -> list[str]:
    """Generate random words with a low probability of duplicates."""
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices("abcdefghijklmnoprstuvw", k=rng.randint(4, 8)))
        for _ in range(num_words)
    ]


def generate_text(num_words: int, seed: object) -> str:
    return " ".join(words(num_words, seed))


def replace_words(text: str, num_edits: int, seed: object) -> str:
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    tokens = text.split(" ")
    for index, word in zip(
        random.Random(str(seed)).sample(range(len(tokens)), num_edits),
        words(num_edits, seed),
        strict=True,
    ):
        tokens[index] = word
    return " ".join(tokens)
