"""Helpers for building small test corpora."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from feedhouse.frames import create_local_df


def make_corpus(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame of documents from (doc_id, text) pairs."""
    return create_local_df(spark, rows, "doc_id bigint, text string").repartition(3)


def make_numbered_corpus(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a DataFrame of documents with sequential IDs starting at 0."""
    return make_corpus(spark, enumerate(texts))


def with_extra_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add the given columns, plus some prone to name collisions or quoting bugs, all set to "clutter"."""
    return df.withColumns(
        {
            name: F.lit("clutter")
            for name in (*column_names, "_computed", "count", "a.b c")
        }
    )


def collect_by_id(df: DataFrame, id_column: str = "doc_id") -> dict[int, Row]:
    """Collect rows into a dict keyed by `id_column`, asserting that the IDs are unique."""
    rows = df.collect()
    assert len({row[id_column] for row in rows}) == len(rows)
    return {row[id_column]: row for row in rows}


def generate_random_words(rng: random.Random, count: int) -> list[str]:
    """Generate `count` random, pronounceable pseudowords."""
    return [
        "".join(rng.choice("bdgklmnrst") + rng.choice("aeiou") for _ in range(3))
        for _ in range(count)
    ]
