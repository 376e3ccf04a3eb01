"""Queries that run each corpus operator with its production settings, as functions of ``(spark, data_dir)``.

The operators return texts, spans and token ids. Most of these queries reduce that output to counts and checksums,
which can be retained to audit or compare runs.
"""

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from moodtape.llm.extraction import extract_main_text, train_content_model
from moodtape.llm.mixing import assign_cyclic_weights, plan_mix
from moodtape.llm.neighbours import find_nearest_neighbours
from moodtape.llm.packing import pack_documents, explode_sequence_pieces
from moodtape.llm.page_examples import generate_example_pages
from moodtape.llm.passages import remove_repeated_passages
from moodtape.llm.perplexity_filter import classify_by_perplexity
from moodtape.llm.pii import SpanModel, detect_pii
from moodtape.llm.pii_candidates import STRICT_KINDS
from moodtape.llm.pii_examples import generate_example_sentences
from moodtape.llm.quality_rules import classify_by_quality_rules
from moodtape.llm.simhash import compute_simhash_groups
from moodtape.llm.token_store import TokenStore
from moodtape.llm.tokenizing import broadcast_tokenizer
from moodtape.sources.workspace import make_scratch_folder

PACKING_TOKENIZER = "byte_bpe_50k.json"
STORE_TOKENIZER = "word_bpe_49k.json"
QUERY_ID_STRIDE = 100

# Reference implementations of the queries expressible in plain DuckDB SQL. The tests compare results against them.
NEAREST_VECTORS_SQL = (files(__package__) / "sql" / "nearest_vectors.sql").read_text(
    encoding="utf-8"
)
PASSAGE_REMOVALS_SQL = (files(__package__) / "sql" / "passage_removals.sql").read_text(
    encoding="utf-8"
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def with_checksum(df: DataFrame) -> DataFrame:
    """Add ``ids_crc32``, the unsigned CRC-32 of ``token_ids``."""
    return df.withColumn("ids_crc32", crc32("token_ids"))


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, with boilerplate removed."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(
        pages, train_content_model(generate_example_pages(spark))
    ).drop("html")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's location in the packed sequences, with a checksum of its packed token ids."""
    sequences = pack_documents(
        read_table(spark, data_dir, "documents"),
        broadcast_tokenizer(spark, PACKING_TOKENIZER),
    )
    location_cols = ["sequence_id", "offset", "tier", "step_id", "rank"]
    pieces = with_checksum(explode_sequence_pieces(sequences))
    return pieces.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", *location_cols
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a checksum of the strict-format spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(formatted, ",")

    pii_df = detect_pii(
        read_table(spark, data_dir, "documents"),
        SpanModel.train(generate_example_sentences(spark)),
    )
    counts = [
        size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
        for kind in STRICT_KINDS
    ]
    checksum = sha2(serialize_spans(filter_spans(*STRICT_KINDS)), 256).alias(
        "base_sha256"
    )
    return pii_df.select(
        "doc_id", *counts, checksum, serialize_spans(col("spans")).alias("spans")
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is a multiple of 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors.filter(col("vec_id") % QUERY_ID_STRIDE == 0), vectors
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the combined quality rules."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    classified = classify_by_quality_rules(read_table(spark, data_dir, "documents"))
    return classified.select(
        "doc_id", *count_cols, "base_failed", "kept", "quality_probability"
    )


def passage_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in passages repeated from earlier documents, and checksum the remaining text."""
    deduplicated = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return compute_simhash_groups(read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much of each document is sampled when source weights cycle through 1, 2 and 3."""
    docs = read_table(spark, data_dir, "documents")
    return plan_mix(docs, assign_cyclic_weights(docs)).drop("row_key")


def perplexity_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's perplexity with a model of the trusted documents, and apply its language's threshold."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    return classify_by_perplexity(
        docs, labels, f"{make_scratch_folder(spark)}/model"
    ).drop("row_key")


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, then read back each document's offset, length and checksum."""
    store = TokenStore(spark, f"{make_scratch_folder(spark)}/tokens")
    store.write(
        read_table(spark, data_dir, "documents"),
        broadcast_tokenizer(spark, STORE_TOKENIZER),
    )
    return with_checksum(store.documents()).drop("token_ids")
