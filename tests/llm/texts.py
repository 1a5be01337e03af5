"""Synthetic text and table helpers for the corpus operator tests."""

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from kerbstone.sources.parquet import table_path
from kerbstone.sources.workspace import create_small_df

# Possible input column names that collide with columns the operators create.
CONFLICTING_COLUMN_NAMES = (
    "size",
    "score",
    "shard",
    "node",
    "key",
    "digest",
    "host",
    "_key",
    "_node",
    "_scan",
    "_found",
    "a.b",
)


def generate_text(seed: int, num_words: int, vocab_size: int = 5_000) -> str:
    """Generate a reproducible text of `num_words` random synthetic words."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def table(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    """Create a DataFrame from the rows, append the conflicting columns and coalesce to two partitions."""
    return (
        create_small_df(spark, rows, schema)
        .selectExpr("*", *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES))
        .coalesce(2)
    )


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read a Parquet table as a list of dicts."""
    return pq.read_table(table_path(data_dir, table_name)).to_pylist()


def spaced_words(text: str | None) -> list[bytes]:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    return (text or "").encode().lower().split()


def bare_words(text: str | None) -> list[bytes]:
    """Lowercase ASCII letters and split on non-alphanumeric ASCII characters."""
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())
