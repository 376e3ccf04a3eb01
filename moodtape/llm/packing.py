"""Hierarchical packing of documents into training sequences of several lengths.

Based on Yao et al., "Hierarchical Balance Packing" (2025). Documents are shuffled into pools of bounded size. Within a
pool, each document is assigned to the shortest tier (sequence length) that fits it. Tiers are packed from longest to
shortest, with gaps filled from the shorter tiers. Sequences of the same tier and similar attention cost are then
grouped into training steps.
"""

from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import inline, substr, transform
from pyspark.sql.pandas.types import from_arrow_schema

from moodtape.llm.bundles import group_by_shard
from moodtape.llm.texts import assign_shards, to_offsets
from moodtape.llm.tokenizing import encode_documents, serialize_token_ids

TIERS = (256, 1024, 2048)

_PIECE_TYPE = pa.struct(
    [
        (name, pa.int64())
        for name in ("doc_id", "start", "length", "doc_tokens", "offset")
    ]
)
_SEQUENCE_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("sequence_id", "tier", "step_id", "rank")]
    + [("pieces", pa.list_(_PIECE_TYPE)), ("token_ids", pa.binary())]
)


class Piece(NamedTuple):
    """A span of ``length`` tokens starting at offset ``start`` of the document at index ``doc`` in the pool."""

    length: int
    doc: int
    start: int

    def split(self, length: int) -> tuple["Piece", "Piece"]:
        return Piece(length, self.doc, self.start), Piece(
            self.length - length, self.doc, self.start + length
        )


def pack_documents(
    docs: DataFrame,
    tokenizer: Broadcast,
    tiers: Sequence[int] = TIERS,
    ranks: int = 8,
    end_id: int = 1,
    pool_bytes: int = 4 * 1024 * 1024,
) -> DataFrame:
    """Tokenize documents and pack them into training sequences.

    Returns one row per sequence with ``sequence_id``, ``tier``, ``step_id``, ``rank``, ``pieces`` and ``token_ids``.
    Each document is encoded as the token ids of its ``text`` followed by ``end_id``, and each token belongs to exactly
    one piece. Every sequence is exactly as long as its tier, except for at most one per pool in the shortest tier. In
    each step, each of the ``ranks`` devices has a token budget equal to the longest tier; a pool's last step in a tier
    may be partial. ``token_ids`` holds little-endian unsigned 32-bit integers. Sequence and step ids are unique but not
    consecutive.

    Null or empty text encodes to ``end_id`` alone, and long text spans several sequences. Rows with a null or duplicate
    ``doc_id`` are treated as separate documents. Other columns are ignored, and empty input returns an empty result.
    The result is independent of row order and partitioning.
    """
    if not tiers or min(tiers) < 1 or ranks < 1:
        raise ValueError(
            "Packing needs at least one tier, and tiers and ranks of at least 1."
        )

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        token_ids, doc_offsets = encode_documents(
            tokenizer, pool["text"].combine_chunks(), end_id
        )
        lengths = np.diff(doc_offsets).tolist()
        doc_ids = pool["doc_id"].to_pylist()
        base_id = pool["shard"][0].as_py() << 32
        steps = (
            (tier, step)
            for tier, sequences in pack_tiers(lengths, tiers).items()
            for step in balance_steps(sequences, ranks, max(tiers) // tier)
        )
        rows, chunks, seq_lengths = [], [], []
        for step_idx, (tier, step) in enumerate(steps):
            for rank, sequence in step:
                piece_offsets = list(
                    accumulate((piece.length for piece in sequence), initial=0)
                )
                pieces = [
                    (doc_ids[doc], start, length, lengths[doc], offset)
                    for (length, doc, start), offset in zip(sequence, piece_offsets)
                ]
                rows.append(
                    (base_id + len(rows), tier, base_id + step_idx, rank, pieces)
                )
                chunks += [
                    token_ids[doc_offsets[doc] + start :][:length]
                    for length, doc, start in sequence
                ]
                seq_lengths.append(piece_offsets[-1])
        return pa.table(
            [
                *map(list, zip(*rows)),
                serialize_token_ids(np.concatenate(chunks), to_offsets(seq_lengths)),
            ],
            schema=_SEQUENCE_SCHEMA,
        )

    return group_by_shard(*assign_shards(docs, pool_bytes)).applyInArrow(
        pack_pool, from_arrow_schema(_SEQUENCE_SCHEMA)
    )


def explode_sequence_pieces(sequences: DataFrame) -> DataFrame:
    """Explode :func:`pack_documents` output to one row per piece, with its sequence columns and own ``token_ids``."""

    def with_token_ids(piece):
        return piece.withField(
            "token_ids",
            substr("token_ids", 4 * piece["offset"] + 1, 4 * piece["length"]),
        )

    return sequences.select(
        inline(transform("pieces", with_token_ids)),
        "sequence_id",
        "tier",
        "step_id",
        "rank",
    )


def pack_tiers(
    lengths: Sequence[int], tiers: Sequence[int]
) -> dict[int, list[list[Piece]]]:
    """Pack documents of the given lengths into sequences by tier. Only the shortest tier's last one may be partial."""
    pending = [Piece(length, doc, 0) for doc, length in enumerate(lengths)]
    tiers_desc = sorted(set(tiers), reverse=True)
    packed = {}
    for tier, next_tier in zip(tiers_desc, [*tiers_desc[1:], 0]):
        pending = sorted(
            Piece(min(tier, length - offset), doc, start + offset)
            for length, doc, start in pending
            for offset in range(0, length, tier)
        )
        split_idx = bisect_left(pending, (next_tier + 1,))
        pending, unfilled = pending[:split_idx], _pack_best_fit_decreasing(
            pending[split_idx:], tier
        )
        packed[tier], remainder = _fill_gaps(unfilled, pending, tier)
        if next_tier:
            pending += remainder
        elif remainder or pending:
            packed[tier].append(remainder + pending)
    return packed


def _sequence_length(sequence: list[Piece]) -> int:
    return sum(piece.length for piece in sequence)


def _pack_best_fit_decreasing(
    sorted_pieces: list[Piece], tier: int
) -> list[list[Piece]]:
    """Bin-pack pieces, given in ascending length, by best-fit decreasing. Returns the emptiest sequence first."""
    sequences, gaps = [], []
    for piece in reversed(sorted_pieces):
        gap_idx = bisect_left(gaps, (piece.length,))
        if gap_idx == len(gaps):
            gaps.append((tier, len(sequences)))
            sequences.append([])
        gap, seq_idx = gaps.pop(gap_idx)
        sequences[seq_idx].append(piece)
        insort(gaps, (gap - piece.length, seq_idx))
    return [sequences[seq_idx] for _, seq_idx in reversed(gaps)]


def _fill_gaps(
    unfilled: list[list[Piece]], pending: list[Piece], tier: int
) -> tuple[list[list[Piece]], list[Piece]]:
    """Fill sequences from ``pending``, fullest first, unpacking the emptiest into ``pending`` whenever it runs out.

    Returns the full sequences and the pieces of the sequence that could not be filled, if any.
    """
    filled = []
    while unfilled:
        sequence = unfilled.pop()
        gap = tier - _sequence_length(sequence)
        while gap:
            if not pending and not unfilled:
                return filled, sequence
            if not pending:
                pending += sorted(unfilled.pop(0))
            sequence.append(_take_filler(pending, gap))
            gap -= sequence[-1].length
        filled.append(sequence)
    return filled, []


def _take_filler(pending: list[Piece], gap: int) -> Piece:
    """Pop the longest piece that fits the gap. If none fits, split the shortest piece and return its head."""
    n_fitting = bisect_left(pending, (gap + 1,))
    if n_fitting:
        return pending.pop(n_fitting - 1)
    head, pending[0] = pending[0].split(gap)
    return head


def attention_cost(sequence: list[Piece]) -> int:
    """Return the number of token pairs when attention is restricted to each piece."""
    return sum(piece.length**2 for piece in sequence)


def balance_steps(
    sequences: list[list[Piece]], ranks: int, per_rank: int
) -> Iterator[list[tuple[int, list[Piece]]]]:
    """Group sequences of similar attention cost into steps, assigning ranks in zigzag order to balance the load."""
    by_cost = sorted(sequences, key=attention_cost, reverse=True)
    rank_order = [*range(ranks), *reversed(range(ranks))]
    for start in range(0, len(by_cost), ranks * per_rank):
        step = by_cost[start : start + ranks * per_rank]
        yield [
            (rank_order[i % len(rank_order)], sequence)
            for i, sequence in enumerate(step)
        ]
