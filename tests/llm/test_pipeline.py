"""End-to-end tests for the corpus pipeline, running each stage on the previous stage's output."""

from collections import Counter

import pytest

import corpus_pipeline
from moodtape.llm import queries
from moodtape.sources.workspace import materialize
from tests.comparing import to_records
from tests.llm.corpus import (
    documents,
    make_labels_df,
    make_edge_case_rows,
    prose,
    token_ids,
)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("tables")
    make_labels_df(
        spark, [*((doc_id, 1) for doc_id in range(80)), (200, 0), (201, 0)]
    ).write.parquet(str(path / "labels.parquet"))
    return str(path)


def iter_stage_results(spark, docs_df, data_dir):
    for _, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, data_dir))
        yield docs_df


def test_each_stage_applies_its_transformation_with_edge_case_rows(spark, folder):
    rows = [
        (i, prose(i, 150), "en", ["web", "books", "news"][i % 3]) for i in range(100)
    ]
    rows += [(200 + i, prose(i, 60).replace(" ", "$$ ")) for i in range(4)]
    # The email address is synthetic.
    rows += [
        (300, prose(90, 150)),
        (301, f"{prose(301, 150)} ann@example.com"),
        *make_edge_case_rows(),
    ]
    docs_df = documents(spark, rows, clashing=True)
    *intermediate_dfs, packed_df = iter_stage_results(spark, docs_df, folder)
    assert all(df.dtypes == docs_df.dtypes for df in intermediate_dfs)
    filtered, deduplicated, redacted, mixed = (
        Counter((row["doc_id"], row["text"]) for row in to_records(df))
        for df in intermediate_dfs
    )

    assert {doc_id for doc_id, _ in filtered} >= {
        *range(100),
        300,
        301,
        905,
        907,
        908,
        None,
    }
    assert {doc_id for doc_id, _ in filtered}.isdisjoint(
        {200, 201, 202, 203, 900, 901, 902}
    )
    assert filtered - deduplicated == Counter(
        [(300, prose(90, 150)), (907, prose(907, 60)), (None, prose(907, 60))]
    )
    assert (
        redacted - deduplicated == Counter([(301, f"{prose(301, 150)} [EMAIL]")])
        and redacted.total() == deduplicated.total()
    )
    assert set(mixed) < set(redacted) and 1 < max(mixed.values()) <= 3
    token_counts = (
        copies * len(token_ids(queries.PACKING_TOKENIZER, text))
        for (_, text), copies in mixed.items()
    )
    assert sum(chunk["length"] for chunk in to_records(packed_df)) == sum(token_counts)


def test_every_stage_handles_empty_input(spark, folder):
    assert [
        df.count() for df in iter_stage_results(spark, documents(spark, []), folder)
    ] == [0] * 5


def test_run_packs_a_subset_of_documents(spark, tiny_data):
    n_packed_docs = (
        corpus_pipeline.run(spark, tiny_data).select("doc_id").distinct().count()
    )
    assert 0 < n_packed_docs < queries.read_table(spark, tiny_data, "documents").count()
