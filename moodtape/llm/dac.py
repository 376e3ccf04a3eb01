"""Directly addressable codes (DACs), based on Brisaboa, Ladra and Navarro, "DACs: Bringing Direct Access to
Variable-Length Codes" (2013).

Each value is split into chunks, least significant bits first. Level ``k`` stores the ``k``-th chunk of every value that
has one, a continuation bitmap, and a rank directory for that bitmap. A value's index in the next level is the number of
continuation bits set before it, so random access takes a few lookups and does not decode neighbouring values.

The encoded form is an array of little-endian 64-bit words::

    number of levels | per level: chunk width, number of chunks | per level: chunks, bitmap, rank directory

The last level has no bitmap or rank directory. The directory stores the count of set bits before every eighth bitmap word.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple, Protocol

import numpy as np

from moodtape.llm.texts import to_offsets

WORD_DTYPE = np.dtype("<u8")
_WORDS_PER_RANK = 8


class WordSource(Protocol):
    """Random access to encoded words, whether in memory, memory-mapped or fetched on demand."""

    def __getitem__(self, indices: np.ndarray) -> np.ndarray: ...


class _Level(NamedTuple):
    width: int
    count: int
    chunks_at: int
    bitmap_at: int
    ranks_at: int


def optimal_chunk_widths(values: np.ndarray) -> list[int]:
    """Return the chunk widths that minimize the encoded size, using dynamic programming over the values' bit lengths."""
    max_bits = max(int(values.max(initial=0)).bit_length(), 1)
    n_values_at_bit = [
        len(values),
        *(np.count_nonzero(values >= 1 << start) for start in range(1, max_bits)),
    ]
    flag_bits = 1 + 1 / _WORDS_PER_RANK
    best = {max_bits: (0.0, [])}
    for start in reversed(range(max_bits)):
        best[start] = min(
            (
                n_values_at_bit[start] * (end - start + flag_bits * (end < max_bits))
                + best[end][0],
                [end - start, *best[end][1]],
            )
            for end in range(start + 1, max_bits + 1)
        )
    return best[0][1]


def encode(values: np.ndarray, widths: Sequence[int] | None = None) -> np.ndarray:
    """Encode unsigned 32-bit values using the given chunk widths, or the optimal widths by default."""
    widths = widths or optimal_chunk_widths(values)
    if int(values.max(initial=0)) >> sum(widths):
        raise ValueError(f"Chunks of {list(widths)} bits cannot hold {values.max()}.")
    header, sections = [len(widths)], []
    for level_number, width in enumerate(widths, 1):
        header += [width, len(values)]
        sections.append(_pack_chunks(values & ((1 << width) - 1), width))
        if level_number < len(widths):
            high_bits = values >> width
            has_next = high_bits > 0
            bitmap = np.packbits(
                np.pad(has_next, (0, -len(values) % (64 * _WORDS_PER_RANK))),
                bitorder="little",
            )
            ranks = to_offsets(np.bitwise_count(bitmap.view(WORD_DTYPE)))[
                :-1:_WORDS_PER_RANK
            ]
            sections += [bitmap.view(WORD_DTYPE), ranks.astype(WORD_DTYPE)]
            values = high_bits[np.flatnonzero(has_next)]
    return np.concatenate([np.array(header, WORD_DTYPE), *sections])


def decode(words: np.ndarray) -> np.ndarray:
    """Decode all values from the encoded words."""
    high_bits = None
    for level in reversed(list(_iter_levels(words))):
        values = _unpack_chunks(words[level.chunks_at : level.bitmap_at], level.width)[
            : level.count
        ]
        if high_bits is not None:
            has_next = np.unpackbits(
                words[level.bitmap_at : level.ranks_at].view(np.uint8),
                bitorder="little",
            )
            values[np.flatnonzero(has_next.view(bool))] |= high_bits << level.width
        high_bits = values
    return high_bits


def access(words: WordSource, positions: np.ndarray) -> np.ndarray:
    """Return the values at ``positions``, reading at most 12 words per level for each value."""
    levels = list(_iter_levels(words))
    indices = np.asarray(positions, np.int64)
    if ((indices < 0) | (indices >= levels[0].count)).any():
        raise IndexError(f"The code has {levels[0].count} values.")
    values = np.zeros(len(indices), WORD_DTYPE)
    pending = np.arange(len(indices))
    shift = 0
    for level in levels:
        values[pending] |= (
            _read_bits(words, level.chunks_at, indices * level.width, level.width)
            << shift
        )
        if level is not levels[-1]:
            has_next = _read_bits(words, level.bitmap_at, indices, 1) == 1
            pending = pending[has_next]
            indices = _rank(words, level, indices[has_next])
            shift += level.width
    return values.astype(np.uint32)


def _iter_levels(words: WordSource) -> Iterator[_Level]:
    offset = 1 + 2 * int(words[np.arange(1)][0])
    for width, count in words[np.arange(1, offset)].reshape(-1, 2).tolist():
        bitmap_offset = offset + width * -(-count // 64)
        n_ranks = -(-count // (64 * _WORDS_PER_RANK))
        yield _Level(
            width,
            count,
            offset,
            bitmap_offset,
            bitmap_offset + n_ranks * _WORDS_PER_RANK,
        )
        offset = bitmap_offset + n_ranks * (_WORDS_PER_RANK + 1)


def _read_bits(
    words: WordSource, section_offset: int, bit_offsets: np.ndarray, width: int
) -> np.ndarray:
    shift = (bit_offsets % 64).astype(WORD_DTYPE)
    low = words[section_offset + bit_offsets // 64]
    high = words[section_offset + (bit_offsets + width - 1) // 64]
    return ((low >> shift) | (high << 1 << (63 - shift))) & ((1 << width) - 1)


def _rank(words: WordSource, level: _Level, indices: np.ndarray) -> np.ndarray:
    """Count the set bits before each index in the level's continuation bitmap."""
    block, bit_offsets = np.divmod(indices, 64 * _WORDS_PER_RANK)
    word_offsets = np.arange(_WORDS_PER_RANK)
    bitmap = words[level.bitmap_at + block[:, None] * _WORDS_PER_RANK + word_offsets]
    mask_widths = np.clip(bit_offsets[:, None] - 64 * word_offsets, 0, 64)
    masks = np.array([(1 << n_bits) - 1 for n_bits in range(65)], WORD_DTYPE)
    return (
        words[level.ranks_at + block]
        + np.bitwise_count(bitmap & masks[mask_widths]).sum(axis=1)
    ).astype(np.int64)


def _pack_chunks(chunks: np.ndarray, width: int) -> np.ndarray:
    """Bit-pack chunks into words. Every 64 chunks fill ``width`` words, so each of the 64 lanes has a fixed bit offset."""
    lanes = (
        np.pad(chunks, (0, -len(chunks) % 64))
        .reshape(-1, 64)
        .T.astype(WORD_DTYPE, order="C")
    )
    words = np.zeros((width, lanes.shape[1]), WORD_DTYPE)
    for lane_index, lane in enumerate(lanes):
        word_index, shift = divmod(lane_index * width, 64)
        words[word_index] |= lane << shift
        if shift + width > 64:
            words[word_index + 1] |= lane >> (64 - shift)
    return words.T.ravel()


def _unpack_chunks(packed: np.ndarray, width: int) -> np.ndarray:
    words = np.ascontiguousarray(packed.reshape(-1, width).T)
    lanes = np.empty((64, words.shape[1]), np.uint32)
    for lane_index in range(64):
        word_index, shift = divmod(lane_index * width, 64)
        lane = words[word_index] >> shift
        if shift + width > 64:
            lane |= words[word_index + 1] << (64 - shift)
        lanes[lane_index] = lane & ((1 << width) - 1)
    return lanes.T.ravel()
