"""Helpers for building synthetic text and small test DataFrames. Contains no real text or personal data."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from support import table

SYLLABLES = [
    consonant + vowel for consonant in "bdfgklmnprstvzñ" for vowel in "aeiouéö"
]

# Names the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = """after band bucket component_id count digest end first ids item_id kept kind label leaf matches partner
    predicted rank sample score segment shard size slot spans start tile value""".split()


def words(seed: object, count: int) -> list[str]:
    rng = random.Random(str(seed))
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(count)]


def prose(seed: object, count: int = 120) -> str:
    return " ".join(words(seed, count))


def replace_random_words(text: str, n_words: int, seed: object) -> str:
    """Return the text with `n_words` randomly chosen words replaced."""
    tokens = text.split(" ")
    for pos, word in zip(
        random.Random(str(seed)).sample(range(len(tokens)), n_words),
        words(("new", seed), n_words),
    ):
        tokens[pos] = f"{word}x"
    return " ".join(tokens)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("own") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame of ids and texts, with extra columns whose names collide with those the operators use."""
    return with_conflicting_columns(table(spark, "doc_id long, text string", rows))


def preserves_input_columns(result: DataFrame, docs: DataFrame) -> bool:
    """Return whether the result has the same columns as the input and the conflicting columns are unchanged."""
    values = {
        value for row in result.select(CONFLICTING_COLUMNS).collect() for value in row
    }
    return result.columns == docs.columns and values <= {"own"}


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def stored(data_dir: str, table_name: str, key_col: str, value_col: str) -> dict:
    arrow_table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(
        zip(arrow_table[key_col].to_pylist(), arrow_table[value_col].to_pylist())
    )
