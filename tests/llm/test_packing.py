"""Packing documents into sequences of several lengths."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from moodtape.llm import queries
from moodtape.llm.packing import (
    TIERS,
    Piece,
    attention_cost,
    balance_steps,
    pack_documents,
    pack_tiers,
    explode_sequence_pieces,
)
from moodtape.llm.tokenizing import broadcast_tokenizer
from tests.comparing import assert_same_rows, to_records
from tests.llm.corpus import documents, make_edge_case_rows, prose, token_ids


@settings(database=None, deadline=None, max_examples=300)
@given(
    st.lists(st.integers(1, 90), max_size=40),
    st.sets(st.integers(1, 32), min_size=1, max_size=4),
)
def test_every_token_is_packed_once_and_only_the_very_last_sequence_has_room(
    lengths, tiers
):
    packed = [
        (tier, sequence)
        for tier, sequences in pack_tiers(lengths, list(tiers)).items()
        for sequence in sequences
    ]
    tokens = [
        (doc, start + step)
        for _, sequence in packed
        for length, doc, start in sequence
        for step in range(length)
    ]
    assert sorted(tokens) == [
        (doc, place) for doc, length in enumerate(lengths) for place in range(length)
    ]
    room = [
        (tier, tier - sum(piece.length for piece in sequence))
        for tier, sequence in packed
    ]
    assert all(gap == 0 for _, gap in room[:-1])
    assert all(gap == 0 or 0 < gap < tier == min(tiers) for tier, gap in room[-1:])


def test_gaps_of_the_long_tier_take_whole_short_documents_first():
    assert pack_tiers([13, 3, 4, 2, 2], [4, 16]) == {
        16: [[Piece(13, 0, 0), Piece(3, 1, 0)]],
        4: [[Piece(4, 2, 0)], [Piece(2, 4, 0), Piece(2, 3, 0)]],
    }


def test_ranks_of_a_step_get_equal_tokens_and_nearly_equal_attention():
    chance = random.Random(3)
    sequences = pack_tiers([chance.randint(5, 256) for _ in range(4000)], [256])[256]
    for step in list(balance_steps(sequences, ranks=4, per_rank=8))[:-1]:
        loads = Counter()
        for rank, sequence in step:
            loads[rank] += attention_cost(sequence)
        assert Counter(rank for rank, _ in step) == dict.fromkeys(range(4), 8)
        assert max(loads.values()) < 1.05 * min(loads.values())


def test_odd_rows_are_packed_whole_under_any_partitioning(spark):
    rows = [
        (number, prose(number, 5 + 9 * number)) for number in range(120)
    ] + make_edge_case_rows()
    docs = documents(spark, rows, clashing=True)
    tokenizer = broadcast_tokenizer(spark, queries.PACKING_TOKENIZER)
    pieces = explode_sequence_pieces(
        pack_documents(docs, tokenizer, pool_bytes=200_000)
    )
    packed = Counter(
        (piece["doc_id"], piece["doc_tokens"], place, token)
        for piece in to_records(pieces)
        for place, token in enumerate(
            np.frombuffer(piece["token_ids"], "<u4").tolist(), piece["start"]
        )
    )
    whole = [(row[0], token_ids(queries.PACKING_TOKENIZER, row[1])) for row in rows]
    assert packed == Counter(
        (doc_id, len(ids), *token) for doc_id, ids in whole for token in enumerate(ids)
    )
    assert_same_rows(
        explode_sequence_pieces(
            pack_documents(docs.repartition(7), tokenizer, pool_bytes=200_000)
        ),
        pieces,
    )
    assert pack_documents(documents(spark, []), tokenizer).count() == 0


def test_query_fills_its_sequences_without_gaps(spark, small_data):
    docs = to_records(queries.read_table(spark, small_data, "documents"))
    ids = {
        row["doc_id"]: np.array(
            token_ids(queries.PACKING_TOKENIZER, row["text"]), "<u4"
        )
        for row in docs
    }
    sequences = defaultdict(list)
    for piece in sorted(
        to_records(queries.packed_pieces(spark, small_data)),
        key=lambda piece: piece["offset"],
    ):
        assert piece["ids_crc32"] == zlib.crc32(
            ids[piece["doc_id"]][piece["start"] :][: piece["length"]]
        )
        sequences[piece["sequence_id"], piece["tier"]].append(piece)
    for pieces in sequences.values():
        lengths = [piece["length"] for piece in pieces]
        assert [piece["offset"] for piece in pieces] == list(
            accumulate(lengths[:-1], initial=0)
        )
    assert {tier for _, tier in sequences} == set(TIERS)
    assert (
        0
        <= sum(tier for _, tier in sequences) - sum(map(len, ids.values()))
        < min(TIERS)
    )
