"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Names that the operators use for intermediate and output columns.
_CONFLICTING_COLUMNS = """row key rank total lot block bucket spans words score size shard slot start length
    offset sequence_id excerpts count kind value parts people n_words stratum label links""".split()


def table(
    spark: SparkSession, schema: str, rows: list[tuple], num_partitions: int = 3
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    df = spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema), schema)
    return df.coalesce(num_partitions)


def documents(spark: SparkSession, texts: list[str | None] | dict) -> DataFrame:
    rows = texts.items() if isinstance(texts, dict) else enumerate(texts)
    return table(spark, "doc_id bigint, text string", list(rows))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: F.lit("extra")
            for name in _CONFLICTING_COLUMNS
            if name not in df.columns
        }
    )


def generate_text(words: int, seed: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(words))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


SHARED_TEXT = generate_text(40, seed=1)
LONG_TEXT = f"{generate_text(60_000, seed=2)}\n{SHARED_TEXT}"

# Texts remaining from `create_edge_case_documents` after dropping null IDs and deduplicating by ID.
EDGE_CASE_TEXTS = {
    -(2**63): SHARED_TEXT,
    1: None,
    2: "",
    3: " \t\r\n",
    4: SHARED_TEXT,
    5: "zulu",
    6: "é ß 配船 🚢\x00 " + "x" * 20_000,
    2**63 - 1: LONG_TEXT,
}


def create_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Create a documents DataFrame that covers edge cases.

    Includes nulls in every column, blank and very long texts, duplicate rows and IDs, and
    conflicting column names.
    """
    extra_rows = [(4, SHARED_TEXT), (5, "alpha"), (None, SHARED_TEXT), (None, None)]
    rows = [
        (doc_id, text, "en" if text else None, "web" if doc_id == 4 else None, None)
        for doc_id, text in [*EDGE_CASE_TEXTS.items(), *extra_rows]
    ]
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    return with_conflicting_columns(table(spark, schema, rows))


def run_corpus_sql(data_dir: str, query: str) -> list[dict]:
    """Run a DuckDB query against the corpus tables in `data_dir` and return its rows."""
    with duckdb.connect() as connection:
        for name in ("documents", "labels", "benchmark", "pages"):
            connection.read_parquet(str(Path(data_dir, f"{name}.parquet"))).create_view(
                name
            )
        return pa.table(connection.sql(query).arrow()).to_pylist()


def load_sample_texts(data_dir: str) -> dict[int, str | None]:
    return {
        row["doc_id"]: row["text"] for row in run_corpus_sql(data_dir, "FROM documents")
    }
