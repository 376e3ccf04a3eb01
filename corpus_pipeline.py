"""Pipeline from raw documents to packed training sequences: filter, deduplicate, redact, mix and pack.

Each stage takes the SparkSession, the previous stage's output and the input table directory. All stages except the last
preserve the input columns. Each result is materialized before the next stage reads it, so losing an executor
recomputes part of one stage at most. Every stage returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from moodtape.llm.mixing import assign_cyclic_weights, mix_documents, plan_mix
from moodtape.llm.packing import pack_documents, explode_sequence_pieces
from moodtape.llm.perplexity_filter import classify_by_perplexity
from moodtape.llm.pii import SpanModel, redact_pii
from moodtape.llm.pii_examples import generate_example_sentences
from moodtape.llm.queries import PACKING_TOKENIZER, read_table, with_checksum
from moodtape.llm.rows import filter_by_verdicts
from moodtape.llm.simhash import drop_near_duplicates
from moodtape.llm.tokenizing import broadcast_tokenizer
from moodtape.sources.workspace import materialize, make_scratch_folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that have no words or whose perplexity is too high for their language. Duplicates are kept."""
    labels = read_table(spark, sf_dir, "labels")
    return filter_by_verdicts(
        docs,
        classify_by_perplexity(docs, labels, f"{make_scratch_folder(spark)}/model"),
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each SimHash cluster. Rows without words form a single cluster."""
    return drop_near_duplicates(docs, shingle=3, radius=3)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders. No rows are dropped, and null text stays null."""
    return redact_pii(docs, SpanModel.train(generate_example_sentences(spark)))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample rows to source weights that cycle through 1, 2 and 3 (null source last). Copies keep their id."""
    return mix_documents(docs, plan_mix(docs, assign_cyclic_weights(docs)))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the training sequence pieces with their ids. Every copy is packed; null text yields only the EOS token."""
    return with_checksum(
        explode_sequence_pieces(
            pack_documents(docs, broadcast_tokenizer(spark, PACKING_TOKENIZER))
        )
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("pii_redaction", redact),
    ("source_mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in order on the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
