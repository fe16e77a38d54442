"""Synthetic texts and vectors for tests, and helpers for reading the corpus tables."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENTS_SCHEMA = "doc_id long, text string"
EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>"

EDGE_CASE_TEXTS = [
    "",
    " \t\r\n\x0b\x0c ",
    "It's 42\u00a0°C,  isn't it?\r\n\r\n\tWe'll SEE.  ",
    "naïve cafe\u0301 \u0301 ΟΔΟΣ İstanbul 漢字 🙂🙂 \u2028 \x1c\x85",
    "nul \x00 and\x00more <|endoftext|> <unk> \\n",
    "x" * 20_000,
]


def make_random_words(n_words: int, seed: int, vocabulary: int = 50_000) -> list[str]:
    return [
        f"w{n}" for n in np.random.default_rng(seed).integers(vocabulary, size=n_words)
    ]


def read_table_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{table}.parquet")).to_pylist()


def run_sql_on_table(query: str, data_dir: str, table: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.register(table, pq.read_table(Path(data_dir, f"{table}.parquet")))
        return connection.sql(query).to_arrow_table()
