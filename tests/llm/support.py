"""Synthetic corpora and shared helpers for the corpus tests."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lossrun.runtime import create_local_df
from lossrun.sql_definitions import load_sql_definitions

# Synthetic edge cases: null or blank text, unusual whitespace, multibyte characters, a huge word.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "One  two",
    "café\u00a0au\u2003lait 世界 \U0001f600 \x00 \x1c\x85 İSTANBUL",
    "x" * 70_000,
    "trailing space \n",
]

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: str | None, fold: bool = False) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        (text or "").translate(_ASCII_LOWERCASE_TABLE if fold else {}),
    )


def generate_words(
    rng: random.Random, count: int, alphabet: str = "abcdefghijklmn"
) -> list[str]:
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 11))) for _ in range(count)]


def documents(
    spark: SparkSession, rows: Iterable[tuple], extra_fields: str = ""
) -> DataFrame:
    """Create a multi-partition DataFrame with ``doc_id``, ``text`` and any ``extra_fields``."""
    return create_local_df(
        spark, rows, f"doc_id long, text string{extra_fields}"
    ).repartition(3)


def with_clashing_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns that collide with an operator's internal names, plus one that needs quoting."""
    return df.withColumns({name: F.lit(name) for name in (*names, "odd.name", "_salt")})


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    return {row[key]: row for row in df.collect()}


def run_sql_definition(data_dir: str, name: str) -> pa.Table:
    """Run the named SQL definition in DuckDB against the corpus tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for table in ("documents", "embeddings", "pages"):
            conn.read_parquet(str(Path(data_dir) / f"{table}.parquet")).create_view(
                table
            )
        return conn.sql(load_sql_definitions()[name]).to_arrow_table()
