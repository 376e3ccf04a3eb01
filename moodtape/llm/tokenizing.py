"""Text tokenization with a ``tokenizers`` file, using a per-worker cache to avoid re-encoding repeated words."""

import os
from dataclasses import dataclass
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from moodtape.llm.texts import as_strings, release_memory, slice_bounds, to_offsets

_CACHE_MAX_BYTES = 96 * 1024 * 1024
_ENCODE_CHUNK_BYTES = 16 * 1024

# Exercises each kind of split point next to contractions, digits, accents, punctuation runs and varied whitespace.
_PROBE_TEXT = "It's 12,345.6 km, we'd say.\n\nThe  café, \t l'été.\u00a0 So... e.g.,x; www.a.com (b).\r\n'S да, 日本 語. end "


@dataclass(frozen=True)
class TokenizerFile:
    """A serialized tokenizer. A worker reuses its cached encoder for as long as its tasks use the same broadcast."""

    definition: str

    @cached_property
    def encoder(self) -> "_Encoder":
        return _Encoder(self.definition)


def broadcast_tokenizer(
    spark: SparkSession, file_name: str, folder: str | None = None
) -> Broadcast:
    """Broadcast a tokenizer file to the executors. ``folder`` defaults to the ``TOKENIZER_DIR`` environment variable."""
    path = Path(folder or os.environ["TOKENIZER_DIR"], file_name)
    return spark.sparkContext.broadcast(TokenizerFile(path.read_text(encoding="utf-8")))


def encode_documents(
    tokenizer: Broadcast, texts: pa.Array, eos_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids of all texts, with ``eos_id`` appended to each, and the per-text offsets.

    No other special tokens are added, and special-token strings within a text are encoded as ordinary text.
    """
    ids, offsets = tokenizer.value.encoder.encode(texts)
    release_memory()
    return np.insert(ids, offsets[1:], eos_id), offsets + np.arange(len(offsets))


def serialize_token_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Serialize the ids between consecutive offsets as little-endian unsigned 32-bit integers."""
    buffers = [
        None,
        pa.py_buffer(4 * offsets.astype(np.int64)),
        pa.py_buffer(np.ascontiguousarray(ids, "<u4")),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


class _Encoder:
    """Pre-splits texts into words at boundaries the tokenizer would use anyway, and caches each word's token ids.

    Falls back to encoding whole texts if tokens can span those boundaries or the tokenizer marks the start of a text.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._forget()
        probe = pa.array([_PROBE_TEXT])
        self._cuts_are_safe = np.array_equal(
            self._by_word(probe)[0], self._directly(probe).values.to_numpy()
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self._cuts_are_safe:
            return self._by_word(texts)
        ids = self._directly(texts)
        return ids.values.to_numpy(), ids.offsets.to_numpy()

    def _forget(self) -> None:
        self._words, self._word_ids = pa.array([], pa.binary()), pa.array(
            [], pa.list_(pa.uint32())
        )

    def _directly(self, texts: pa.Array) -> pa.ListArray:
        id_lists = [
            encoding.ids
            for start, end in slice_bounds(texts, _ENCODE_CHUNK_BYTES)
            for encoding in self._tokenizer.encode_batch_fast(
                as_strings(texts[start:end]), add_special_tokens=False
            )
        ]
        offsets = to_offsets(np.fromiter(map(len, id_lists), np.int64, len(id_lists)))
        return pa.ListArray.from_arrays(
            offsets, np.fromiter(chain.from_iterable(id_lists), np.uint32, offsets[-1])
        )

    def _by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words, word_offsets = _split_texts(texts)
        encoded = words.dictionary_encode()
        ids = self._recall(encoded.dictionary).take(encoded.indices)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[word_offsets]

    def _recall(self, distinct_words: pa.Array) -> pa.ListArray:
        if self._words.nbytes + self._word_ids.nbytes > _CACHE_MAX_BYTES:
            self._forget()
        # Build the hash table from the small set of requested words, and probe it with the larger cache.
        matches = (
            pc.index_in(self._words, value_set=distinct_words).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(matches >= 0)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[matches[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        new_words = distinct_words.take(misses)
        word_ids = pa.concat_arrays([self._word_ids, self._directly(new_words)])
        self._words, self._word_ids = (
            pa.concat_arrays([self._words, new_words]),
            word_ids,
        )
        return word_ids.take(cache_indices)


def _split_texts(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split before a space that follows a visible character, and before a comma or full stop that follows a letter.

    Returns the parts and the offset of each text's first part, followed by the total number of parts.
    """
    binary = texts.cast(pa.binary())
    _, offset_buffer, data_buffer = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int32)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    data = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]

    delimiters = (
        np.flatnonzero(
            (data[2:] == ord(" ")) | (data[2:] == ord(",")) | (data[2:] == ord("."))
        )
        + 2
    )
    prev = data[delimiters - 1]
    lead = data[delimiters - 2]
    # Two-byte characters with lead byte 0xC3 or above are never whitespace; 0xC3 ones are letters except × and ÷.
    after_visible = ((prev > 0x20) & (prev < 0x7F)) | ((lead >= 0xC3) & (lead <= 0xDF))
    after_letter = (((prev | 0x20) >= ord("a")) & ((prev | 0x20) <= ord("z"))) | (
        (lead == 0xC3) & ((prev | 0x20) != 0xB7)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[
        delimiters[np.where(data[delimiters] == ord(" "), after_visible, after_letter)]
    ] = True
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary).astype(np.int32)
    parts = pa.Array.from_buffers(
        pa.binary(),
        len(boundaries) - 1,
        [None, pa.py_buffer(boundaries), pa.py_buffer(data)],
    )
    return parts, np.searchsorted(boundaries, offsets)
