"""Helpers for building small test corpora. All texts, pages and URLs in these tests are synthetic."""

import os
import random
from pathlib import Path

import pyarrow.parquet as pq

from vitalsheets.operators.frames import create_constant_table

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "a",
    "É é ж 漢字 🙂",
    "x" * 30_000,
    "one two\n\nthree\x0b",
]


def table(spark, rows, schema, num_partitions=3):
    return create_constant_table(spark, rows, schema).repartition(num_partitions)


def make_documents(spark, texts, num_partitions=3):
    """Build a documents DataFrame from (doc_id, text) pairs or from texts, using the index as ID."""
    rows = [
        text if isinstance(text, tuple) else (i, text) for i, text in enumerate(texts)
    ]
    return table(spark, rows, "doc_id long, text string", num_partitions)


def with_dummy_columns(df, *names):
    """Add dummy columns whose names may collide with an operator's internal columns."""
    return df.selectExpr("*", *(f"'clash' AS `{name}`" for name in names))


def words(count, seed):
    rng = random.Random(seed)
    return [
        "".join(rng.choices("aeilmnorstué", k=rng.randint(2, 8))) for _ in range(count)
    ]


def make_prose(word_count, seed):
    return " ".join(words(word_count, seed)) + "."


def read_parquet_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def tokenizer_file(name):
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)
