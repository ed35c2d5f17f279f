"""Small synthetic corpora and shared test helpers."""

import os
import random
import re
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from touchline.llm.tokenizing import BPE_VOCAB_FILE
from touchline.sources.tables import literal_table, table_path

# Names that collide with the operators' output and internal columns.
CONFLICTING_COLUMNS = "score node ids start length digest piece seed stream kept rank label tile component".split()


def generate_text(num_words: int, seed: int, alphabet: str = "abcdefghijklmnop") -> str:
    """Generate a text of random words, twelve per line."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[start : start + 12]) for start in range(0, num_words, 12)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "a",
    "Two  words ",
    "two\nWORDS",
    "1234 !!! #*$%&|<>",
    "it's  they're\n\n\nwe'll \n x y  z <|endoftext|> a<|endoftext|>b",
    "Ünï ﬁ 漢字かな 😀👩‍👩‍👧 привет мир \x00 ▁marker \u0085 é",
    "same line\nsame line\r\nsame line\n \n \nsame line",
    "go " * 300,
    "x" * 3000,
    generate_text(60_000, 0),
]

EDGE_CASE_ROWS = [(3 * index - 5, text) for index, text in enumerate(EDGE_CASE_TEXTS)]
EDGE_CASE_ROWS += [
    (2**40, "a repeated row"),
    (2**40, "a repeated row"),
    (None, "a row without an id"),
]


def create_df(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame from ``rows``, adding any missing ``CONFLICTING_COLUMNS`` to expose name collisions."""
    df = literal_table(spark, rows, schema).coalesce(3)
    return df.withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def read_table_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a table as row tuples, without using Spark."""
    table = pq.read_table(table_path(data_dir, table_name), columns=list(columns))
    return list(zip(*table.to_pydict().values(), strict=True))


def run_duckdb(statement: str, **tables: pa.Table) -> pa.Table:
    """Run a SQL statement in DuckDB against the given Arrow tables."""
    with duckdb.connect() as connection:
        for name, table in tables.items():
            connection.register(name, table)
        return pa.table(connection.sql(statement))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def get_vocabulary_path(vocab_file: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], vocab_file)


def encode_texts(
    texts: list[str | None], vocab_file: str = BPE_VOCAB_FILE
) -> list[list[int]]:
    """Encode each full text with the reference tokenizer and return its token IDs."""
    tokenizer = Tokenizer.from_file(str(get_vocabulary_path(vocab_file)))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def unpack_token_ids(packed_ids: bytes) -> list[int]:
    return np.frombuffer(packed_ids, "<u4").tolist()
