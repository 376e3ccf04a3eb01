"""Helpers for building small test corpora. All text is synthetic."""

import os
import random
import re
from collections.abc import Iterable, Sequence
from functools import cache

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

DOCUMENT_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("text", pa.string()),
        ("lang", pa.string()),
        ("source", pa.string()),
        ("n_chars", pa.int64()),
    ]
)
# Names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = (
    "shard row row_key copies times size fingerprint kept spans start score rank weight n_words _salt _range a.b"
).split()

_VOCABULARY = ["the", "of", "and", "to", "in", "that"] + [
    a + b + c for a in "bdfgklmnprst" for b in "aeiou" for c in ("nt", "rel", "st", "m")
]


def prose(seed: int, n_words: int) -> str:
    """Generate sentences of synthetic words with a Zipf-like frequency distribution."""
    rng = random.Random(seed)
    sampled_words = rng.choices(
        _VOCABULARY, [1 / (rank + 4) for rank in range(len(_VOCABULARY))], k=n_words
    )
    return " ".join(
        word + "." * (rng.random() < 0.08 or i == n_words)
        for i, word in enumerate(sampled_words, 1)
    )


def make_edge_case_rows() -> list[tuple]:
    """Return rows with nulls in every column, empty, blank and very long texts, ties, and duplicate rows and IDs."""
    return [
        (900, None, "en", "web"),
        (901, "", None, None),
        (902, " \t\r\n\x0b\x0c ", "en", "web"),
        (903, "One", "en", None),
        (904, "Ünï çödé kept whole 日本語 🙂 <|endoftext|> \x00 nul", "xx", "wéb"),
        (905, prose(905, 40_000), "en", "books"),
        (906, "x" * 30_000, "en", "web"),
        (907, prose(907, 60), "en", "web"),
        (907, prose(907, 60), "en", "web"),
        (908, prose(908, 60), "en", "web"),
        (908, prose(909, 60), None, "web"),
        (None, prose(907, 60), "en", "web"),
        (None, prose(910, 60), "en", "books"),
        (None, None, None, None),
        (-(2**63), prose(911, 30), "en", "web"),
    ]


def documents(
    spark: SparkSession, rows: Iterable[Sequence], clashing: bool = False
) -> DataFrame:
    """Build a multi-partition DataFrame from ``(doc_id, text[, lang[, source]])``, with optional conflicting columns."""
    full_rows = [
        (*row, *("en", "web")[len(row) - 2 :], None if row[1] is None else len(row[1]))
        for row in rows
    ]
    return make_df(spark, full_rows, DOCUMENT_SCHEMA, clashing)


def make_labels_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return make_df(
        spark,
        rows,
        pa.schema([("doc_id", pa.int64()), ("quality", pa.int32())]),
        clashing=True,
    )


def make_df(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: pa.Schema,
    clashing: bool = False,
) -> DataFrame:
    df = spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )
    return df.repartition(3).select(
        "*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS if clashing)
    )


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@cache
def _tokenizer(name: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    tokenizer.encode_special_tokens = True
    return tokenizer


def token_ids(name: str, text: str | None) -> list[int]:
    """Encode a document directly with the named tokenizer and append the EOS token ID."""
    return [*_tokenizer(name).encode(text or "", add_special_tokens=False).ids, 1]


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.read_parquet(
                os.path.join(data_dir, f"{name}.parquet")
            ).create_view(name)
        return connection.sql(sql).to_arrow_table()
