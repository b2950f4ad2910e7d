"""Test data and helpers for the corpus tests. All words, pages and hosts are synthetic."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row

from flatsift.plain_sql import build_sql
from tests.comparing import assert_same_rows

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "12 345 ...",
    "a",
    "One two",
    "one  TWO\n",
    "ÉCOLE école İ ß ǅ",
    "nul\x00 in\x00side \x1f\x7f\x85\xa0 words",
    "没有空格的句子，也有😀表情。",
    "a literal ▁ mark and <s> <0x41> \U0010ffff",
    "la " * 500,
]
_TABLE_SCHEMAS = {
    "documents": {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    },
    "pages": {"page_id": "int64", "url": "string", "html": "string"},
    "labels": {"doc_id": "int64", "quality": "int32"},
    "benchmark": {"item_id": "int64", "text": "string"},
}
_SYLLABLES = {
    "ka": ("ka", "ru", "mi", "to", "shi", "na", "ko"),
    "bl": ("blor", "est", "ing", "gle", "ump", "qwe"),
}


def random_words(rng: random.Random, n_words: int, language: str = "ka") -> list[str]:
    return [
        "".join(rng.choices(_SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]


def prose(rng: random.Random, n_words: int, language: str = "ka") -> str:
    return " ".join(random_words(rng, n_words, language))


def collect_sorted_by_id(df: DataFrame) -> list[Row]:
    """Collect the rows and sort them by the first column."""
    return sorted(df.collect(), key=lambda row: row[0])


def write_corpus(folder: Path, **tables: list[tuple]) -> str:
    """Write every corpus table. Omitted tables are empty, and omitted trailing columns are null."""
    for name, columns in _TABLE_SCHEMAS.items():
        rows = [dict(zip(columns, row, strict=False)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(columns.items())),
            folder / f"{name}.parquet",
        )
    return str(folder)


def assert_matches_named_sql(df: DataFrame, folder: str, query_name: str) -> None:
    connection = duckdb.connect()
    for table in _TABLE_SCHEMAS:
        connection.sql(f"CREATE VIEW {table} AS FROM '{folder}/{table}.parquet'")
    expected = connection.sql(build_sql(query_name))
    assert df.columns == expected.columns
    assert_same_rows(df.collect(), expected.fetchall())
