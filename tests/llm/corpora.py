"""Builders and helpers for the corpus tests. All texts and vectors are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from quotelens.functions.frames import create_literal_table

# Synthetic texts that cover edge cases in splitting and encoding.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n \t\r\n",
    "a",
    "it's   they're\n\n  we'll 'tis ''s",
    "trailing spaces   ",
    "Ünïcödé İstanbul ΟΔΟΣ é ́x 漢字とかな 😀👩‍👩‍👧 \U00031350abc",
    "no break em　wide\u0085next line \x1c\x1f ᠎﻿ end",
    "nul\x00byte and \x01 mark",
    "before<|endoftext|>after  <|endoftext|>\n<|startoftext|> <|endoftext",
    "3.14159, 1,000,000 and x2y... (really?!)",
    "x" * 3000,
    "again and " * 4000,
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    """row id word ids score size spans cuts kept removed start end bucket block
    digest key_id key_hash draw weight target repeats source_key position norm rank n _salt _part
    class_id decoded redacted""".split()
)


def documents(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Sequence[int | None] | None = None,
) -> DataFrame:
    """Build a documents table, numbering rows from 0 unless ``ids`` is given."""
    rows = enumerate(texts) if ids is None else zip(ids, texts, strict=True)
    return create_literal_table(spark, rows, "doc_id long, text string").coalesce(2)


def vectors(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a table from ``(vec_id, embedding, label)`` rows."""
    return create_literal_table(
        spark, rows, "vec_id long, embedding array<float>, label int"
    ).coalesce(2)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns that collide with the operators' internal names, plus one with a dotted name."""
    return df.select(
        "*", *(lit("mine").alias(name) for name in [*CONFLICTING_COLUMNS, "a.b"])
    )


def generate_words(seed: int, n_words: int) -> list[str]:
    """Generate a reproducible sequence of random words that differs between seeds."""
    rng = random.Random(seed)
    letters = "abcdeéfghijklmnoprstu"
    return ["".join(rng.choices(letters, k=rng.randint(2, 9))) for _ in range(n_words)]


def read_column_by_key(data_dir: str, table: str, key: str, value: str) -> dict:
    """Read an input table into a dict mapping its ``key`` column to its ``value`` column."""
    columns = pq.read_table(
        f"{data_dir}/{table}.parquet", columns=[key, value]
    ).to_pydict()
    return dict(zip(columns[key], columns[value], strict=True))


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    """Collect rows into a dict by ``key``, asserting that the key is unique."""
    rows = df.collect()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def executed_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
