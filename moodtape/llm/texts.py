"""Executor-side text utilities: size-bounded batching, word splitting and n-gram hashing.

A word is a run of characters other than the space and U+0009 to U+000D.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type
from xxhash import xxh64_intdigest

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SLICE_BYTES = 2 * 1024 * 1024

# Odd multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_MIX_ONE = 0xBF58476D1CE4E5B9
_MIX_TWO = 0x94D049BB133111EB


def sanitize_text(column: str = "text") -> Column:
    """Cast the column to a string, replacing null with the empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit("")).alias(column)


def assign_shards(docs: DataFrame, shard_bytes: int) -> tuple[DataFrame, int]:
    """Return ``doc_id`` and ``text`` with a ``shard`` of about ``shard_bytes`` of text, and the number of shards.

    The shard is a hash of the id and text, so duplicate texts are spread out and retries are deterministic.
    """
    texts = docs.select(col("doc_id").cast("long"), sanitize_text())
    n_shards = (
        docs.agg(F.sum(coalesce(octet_length("text"), lit(0)) + 16)).first()[0] or 0
    ) // shard_bytes + 1
    return (
        texts.withColumn("shard", pmod(xxhash64("doc_id", "text"), lit(n_shards))),
        n_shards,
    )


def slice_bounds(
    texts: pa.Array, target_bytes: int = SLICE_BYTES
) -> Iterator[tuple[int, int]]:
    """Return row ranges of about ``target_bytes`` each. A text is never split, regardless of its length."""
    slice_ids = to_offsets(pc.binary_length(texts).to_numpy())[:-1] // target_bytes
    return pairwise([*run_starts(slice_ids).tolist(), len(texts)])


def slice_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that their size is bounded by the bytes in ``column`` rather than by row count."""
    for batch in batches:
        yield from (
            batch[start:end] for start, end in slice_bounds(batch[column], target_bytes)
        )
        release_memory()


def release_memory() -> None:
    """Return freed Arrow and NumPy memory to the OS. Otherwise a reused worker retains both allocators' peak usage."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: pa.DataType, column: str = "text"
) -> Column:
    """Apply ``func`` as an Arrow UDF to size-bounded slices of whole texts, treating null as the empty string."""

    def apply(texts: pa.Array) -> pa.Array:
        chunks = [
            func(texts[start:end]).cast(return_type)
            for start, end in slice_bounds(texts)
        ]
        release_memory()
        return pa.chunked_array(chunks, return_type).combine_chunks()

    return arrow_udf(apply, from_arrow_type(return_type))(sanitize_text(column))


def as_bytes(texts: pa.Array) -> np.ndarray:
    """Convert each text to its UTF-8 bytes."""
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)


def as_strings(texts: pa.Array) -> list[str]:
    """Convert each text to a Python string."""
    return texts.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist()


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixer, a bijection on 64-bit integers where every output bit depends on all input bits."""
    mixed = values.astype(np.uint64) + _GOLDEN
    mixed = (mixed ^ (mixed >> 30)) * _MIX_ONE
    mixed = (mixed ^ (mixed >> 27)) * _MIX_TWO
    return mixed ^ (mixed >> 31)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the sliding window of ``width`` values starting at each position, zero-padding past the end."""
    padded = np.concatenate([hashes, np.zeros(width, np.uint64)])
    acc = hashes.copy()
    for offset in range(1, width):
        acc *= _GOLDEN
        acc += padded[offset : offset + len(hashes)]
    return mix_hash64(acc)


@dataclass(frozen=True)
class TokenizedTexts:
    """The concatenated words of several texts, as ``ids`` into ``vocabulary``. Text ``i`` starts at ``offsets[i]``."""

    ids: np.ndarray
    vocabulary: pa.Array
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        word_lists = pc.ascii_split_whitespace(texts)
        encoded = word_lists.flatten().dictionary_encode()
        ids = encoded.indices.to_numpy()
        offsets = word_lists.offsets.to_numpy()
        blanks = np.flatnonzero(ids == pc.index(encoded.dictionary, "").as_py())
        return cls(
            np.delete(ids, blanks),
            encoded.dictionary,
            offsets - np.searchsorted(blanks, offsets),
        )

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self, vocabulary: pa.Array | None = None) -> np.ndarray:
        """Return a hash of each word that is stable across tasks. ``vocabulary`` overrides the stored vocabulary."""
        words = as_bytes(self.vocabulary if vocabulary is None else vocabulary)
        return np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))[self.ids]

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start positions of all ``width``-word windows that fit within a single text."""
        return np.flatnonzero(
            np.arange(len(self.ids)) + width <= np.repeat(self.offsets[1:], self.counts)
        )

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word integer or boolean ``values`` by text."""
        return np.diff(to_offsets(values)[self.offsets])

    def covered(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a mask of the words that fall within any ``[start, end)`` range."""
        size = len(self.ids) + 1
        return (
            np.cumsum(
                np.bincount(starts, minlength=size) - np.bincount(ends, minlength=size)
            )[:-1]
            > 0
        )

    def joined(self, positions: np.ndarray, counts: np.ndarray) -> pa.Array:
        """Build space-joined texts from the words at ``positions``, using the next ``counts[i]`` for text ``i``."""
        words = pa.LargeListArray.from_arrays(
            to_offsets(counts), self.vocabulary.take(self.ids[positions])
        )
        return pc.binary_join(words, pa.scalar(" ", self.vocabulary.type))
