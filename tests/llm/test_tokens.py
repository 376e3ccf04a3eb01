"""Tests for tokenization, directly addressable codes (DAC) and the token store."""

import zlib
from itertools import accumulate
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from moodtape.llm import dac, queries
from moodtape.llm.token_store import TokenStore
from moodtape.llm.tokenizing import TokenizerFile, encode_documents, broadcast_tokenizer
from moodtape.session import session_settings
from tests.comparing import assert_same_rows, to_records
from tests.llm.corpus import documents, make_edge_case_rows, prose, token_ids

EDGE_CASE_TEXTS = st.lists(
    st.text("   ,,..\n\t'sdtAΣz09!é×÷ß́  \x85\x1cя日🙂", max_size=40), max_size=5
)


def encode_to_lists(tokenizer, texts):
    ids, offsets = encode_documents(
        tokenizer, pa.array(["sliced off", *texts], pa.string())[1:], 1
    )
    return [token_ids.tolist() for token_ids in np.split(ids, offsets)[1:-1]]


@pytest.mark.parametrize("name", [queries.PACKING_TOKENIZER, queries.STORE_TOKENIZER])
def test_per_word_encoding_matches_reference_tokenizer(spark, name):
    tokenizer = broadcast_tokenizer(spark, name)

    @settings(database=None, deadline=None, max_examples=400)
    @given(EDGE_CASE_TEXTS)
    def assert_matches_reference(texts):
        assert encode_to_lists(tokenizer, texts) == [
            token_ids(name, text) for text in texts
        ]

    assert_matches_reference()


def test_prefix_space_tokenizer_falls_back_to_whole_text_encoding(spark):
    tokenizer = Tokenizer.from_str(
        broadcast_tokenizer(spark, queries.PACKING_TOKENIZER).value.definition
    )
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    broadcast_stub = SimpleNamespace(value=TokenizerFile(tokenizer.to_str()))
    assert encode_to_lists(broadcast_stub, ["One, two."]) == [
        [*tokenizer.encode("One, two.").ids, 1]
    ]


@pytest.mark.parametrize("size", [0, 1, 63, 64, 512, 513, 20_000])
@pytest.mark.parametrize("widths", [None, [32], [8, 8, 8, 8], [1, 13, 7, 11]])
def test_dac_round_trips_and_supports_random_access(size, widths):
    rng = np.random.default_rng(size)
    values = (rng.integers(0, 2**32, size) >> rng.integers(0, 33, size)).astype(
        np.uint32
    )
    encoded = dac.encode(values, widths)
    indices = rng.permutation(size)
    assert np.array_equal(dac.decode(encoded), values)
    assert np.array_equal(dac.access(encoded, indices), values[indices])
    with pytest.raises(IndexError):
        dac.access(encoded, np.array([size]))


def test_dac_compresses_small_values_and_random_access_needs_few_reads():
    values = np.minimum(np.random.default_rng(1).zipf(1.3, 200_000), 49_000).astype(
        np.uint32
    )
    encoded, accessed_indices = dac.encode(values), []

    class ArraySpy:
        def __getitem__(self, indices):
            accessed_indices.extend(indices.ravel())
            return encoded[indices]

    assert dac.access(ArraySpy(), np.array([values.argmax()])).tolist() == [49_000]
    assert len(accessed_indices) < 100
    assert encoded.nbytes < min(
        dac.encode(values, [8, 8]).nbytes,
        dac.encode(values, [4] * 4).nbytes,
        len(values),
    )
    with pytest.raises(ValueError):
        dac.encode(values, [8])


def test_store_round_trips_edge_cases_in_id_order_and_supports_point_lookups(
    spark, tmp_path
):
    rows = [(i, prose(i, 50)) for i in range(80)] + make_edge_case_rows()
    store = TokenStore(spark, str(tmp_path / "a store"))
    tokenizer = broadcast_tokenizer(spark, queries.STORE_TOKENIZER)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        store.write(
            documents(spark, rows, clashing=True), tokenizer, segment_bytes=1000
        )
    assert store.segments().count() > len(list(Path(store.path).glob("*.dac"))) > 1

    stored = sorted(to_records(store.documents()), key=lambda row: row["start"])
    ids = [np.frombuffer(row["token_ids"], "<u4").tolist() for row in stored]
    assert [row["doc_id"] for row in stored] == [
        *sorted(row[0] for row in rows if row[0] is not None),
        *[None] * 3,
    ]
    assert [row["start"] for row in stored] == list(
        accumulate(map(len, ids[:-1]), initial=0)
    )
    expected = [(row[0], token_ids(queries.STORE_TOKENIZER, row[1])) for row in rows]
    assert sorted(zip((row["doc_id"] for row in stored), ids), key=repr) == sorted(
        expected, key=repr
    )

    stream = [token for token_ids in ids for token in token_ids]
    valid_positions = [*range(0, len(stream), 97), len(stream) - 1]
    positions_df = spark.createDataFrame(
        pa.table({"position": [*valid_positions, 0, -1, len(stream), None]})
    )
    assert_same_rows(
        store.tokens_at(positions_df),
        {(position, stream[position]) for position in valid_positions},
    )
    with pytest.raises(FileExistsError):
        store.write(documents(spark, rows), tokenizer)


def test_empty_input_writes_empty_store(spark, tmp_path):
    store = TokenStore(spark, str(tmp_path / "store"))
    store.write(
        documents(spark, []), broadcast_tokenizer(spark, queries.STORE_TOKENIZER)
    )
    assert store.documents().count() == 0


def test_query_reads_back_every_document(spark, tiny_data):
    docs = sorted(
        to_records(queries.read_table(spark, tiny_data, "documents")),
        key=lambda row: row["doc_id"],
    )
    ids = [
        np.array(token_ids(queries.STORE_TOKENIZER, row["text"]), "<u4") for row in docs
    ]
    starts = accumulate(map(len, ids), initial=0)
    expected = [
        (row["doc_id"], start, len(token_ids), zlib.crc32(token_ids))
        for row, start, token_ids in zip(docs, starts, ids)
    ]
    assert_same_rows(queries.stored_tokens(spark, tiny_data), expected)
