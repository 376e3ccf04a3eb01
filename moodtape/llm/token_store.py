"""Binary storage for a tokenized corpus, with random access to any token without decoding its neighbours.

Each task writes one ``.dac`` file of consecutive segments. A segment consists of little-endian 64-bit words::

    document count | document ids | id null flags | token count per document | encoded tokens

The encoding is described in :mod:`moodtape.llm.dac`. The Parquet table ``manifest`` lists the segments and their
offsets in the corpus. It is written last, so a store without it is incomplete, and any file it does not list is an
orphan from a failed task attempt.
"""

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    explode,
    sequence,
    shiftright,
    xxhash64,
)

from moodtape.llm import dac
from moodtape.llm.rows import with_prefix_sum
from moodtape.llm.texts import slice_bounds, to_offsets, sanitize_text
from moodtape.llm.tokenizing import encode_documents, serialize_token_ids
from moodtape.session import get_shuffle_partitions
from moodtape.sources import files
from moodtape.sources.workspace import materialize

_SEGMENTS_SCHEMA = "file string, byte_start long, code_start long, byte_end long, n_docs long, n_tokens long"
_PAGE_WORDS = 512
_LOOKUP_BITS = 20


@dataclass(frozen=True)
class TokenStore:
    """Reads and writes the token files under ``path``, which executors access through Arrow file systems."""

    spark: SparkSession
    path: str

    def write(
        self,
        docs: DataFrame,
        tokenizer: Broadcast,
        eos_id: int = 1,
        segment_bytes: int = 4 << 20,
    ) -> None:
        """Tokenize each ``text``, append ``eos_id``, and write the token ids in ascending ``doc_id`` order.

        A segment holds whole documents totalling about ``segment_bytes`` of text. A null or empty text is stored as
        just ``eos_id``. Null ids sort last, and rows with duplicate ids are all stored, ordered by a hash of their
        text. Other columns are ignored, and empty input produces an empty store. Raises ``FileExistsError`` if the
        folder exists. Each file is renamed to its final name only once complete, so failed tasks are safe to retry.
        """
        if files.exists(self.spark, self.path):
            raise FileExistsError(self.path)
        folder_uri = files.to_arrow_uri(self.spark, self.path)

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            chunks = (
                batch[start:end]
                for batch in batches
                for start, end in slice_bounds(batch["text"], segment_bytes)
            )
            encoded = (
                (chunk["doc_id"], *encode_documents(tokenizer, chunk["text"], eos_id))
                for chunk in chunks
            )
            if first := next(encoded, None):
                yield pa.RecordBatch.from_pylist(
                    _write_segments(folder_uri, chain([first], encoded))
                )

        order = [asc_nulls_last("doc_id"), xxhash64("text")]
        texts = docs.select(col("doc_id").cast("long"), sanitize_text())
        segments = (
            texts.repartitionByRange(*order)
            .sortWithinPartitions(*order)
            .mapInArrow(write_partition, _SEGMENTS_SCHEMA)
        )
        file_order = [col("file"), col("byte_start")]
        manifest = with_prefix_sum(
            materialize(segments), "start", col("n_tokens"), file_order
        )
        manifest.write.parquet(f"{self.path}/manifest")

    def segments(self) -> DataFrame:
        """Read the manifest: each segment's file, byte offsets, counts and corpus token offset (``start``)."""
        return self.spark.read.schema(f"{_SEGMENTS_SCHEMA}, start long").parquet(
            f"{self.path}/manifest"
        )

    def documents(self) -> DataFrame:
        """Read each stored document's ``doc_id``, ``start``, ``n_tokens`` and ``token_ids``.

        ``start`` is the document's token offset in the corpus. Token ids are little-endian unsigned 32-bit integers.
        """
        folder_uri = files.to_arrow_uri(self.spark, self.path)

        def read_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                _read_segment(folder_uri, segment)
                for batch in batches
                for segment in batch.to_pylist()
            )

        segments = self.segments().repartition(
            get_shuffle_partitions(self.spark), "start"
        )
        return segments.mapInArrow(
            read_partition, "doc_id long, start long, n_tokens long, token_ids binary"
        )

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Look up the ``token_id`` at each distinct corpus ``position``. Null and out-of-range positions are dropped.

        Only the pages that hold the required chunks, bitmaps and ranks are read.
        """
        folder_uri = files.to_arrow_uri(self.spark, self.path)

        def look_up_tokens(lookups: pa.Table) -> pa.Table:
            segment = lookups.slice(0, 1).to_pylist()[0]
            with _open(folder_uri, segment["file"]) as file:
                reader = _PagedTokenReader(file, segment["code_start"])
                ids = dac.access(
                    reader, lookups["position"].to_numpy() - segment["start"]
                )
            return pa.table(
                {"position": lookups["position"], "token_id": ids.astype(np.int64)}
            )

        first = col("start")
        last = col("start") + col("n_tokens") - 1
        blocks = sequence(
            shiftright(first, _LOOKUP_BITS), shiftright(last, _LOOKUP_BITS)
        )
        distinct_positions = positions.select(col("position").cast("long")).distinct()
        joined = distinct_positions.withColumn(
            "block", shiftright("position", _LOOKUP_BITS)
        ).join(self.segments().withColumn("block", explode(blocks)), "block")
        joined = joined.filter(col("position").between(first, last))
        by_segment = joined.select("position", "start", "file", "code_start").groupBy(
            "start"
        )
        return by_segment.applyInArrow(look_up_tokens, "position long, token_id long")


def _write_segments(
    folder_uri: str, encoded: Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]
) -> list[dict]:
    """Write one task's file and return its segment metadata. File names are unique, so attempts never collide."""
    file_system, root = FileSystem.from_uri(folder_uri)
    file_system.create_dir(root)
    file_name = (
        f"tokens-{TaskContext.get().partitionId():010d}-{uuid.uuid4().hex[:12]}.dac"
    )
    segments = []
    with file_system.open_output_stream(f"{root}/.{file_name}.draft") as file:
        for doc_ids, token_ids, offsets in encoded:
            null_flags = doc_ids.is_null().to_numpy(zero_copy_only=False)
            header = np.concatenate(
                [
                    [len(doc_ids)],
                    doc_ids.fill_null(0).to_numpy(),
                    null_flags,
                    np.diff(offsets),
                ]
            )
            location = {"file": file_name, "byte_start": file.tell()}
            file.write(header.astype("<i8").tobytes())
            location["code_start"] = file.tell()
            file.write(dac.encode(token_ids).tobytes())
            segments.append(
                {
                    **location,
                    "byte_end": file.tell(),
                    "n_docs": len(doc_ids),
                    "n_tokens": len(token_ids),
                }
            )
    file_system.move(f"{root}/.{file_name}.draft", f"{root}/{file_name}")
    return segments


def _open(folder_uri: str, file_name: str) -> pa.NativeFile:
    file_system, root = FileSystem.from_uri(folder_uri)
    return file_system.open_input_file(f"{root}/{file_name}")


def _read_segment(folder_uri: str, segment: dict) -> pa.RecordBatch:
    with _open(folder_uri, segment["file"]) as file:
        words = np.frombuffer(
            file.read_at(
                segment["byte_end"] - segment["byte_start"], segment["byte_start"]
            ),
            "<i8",
        )
    header, payload = np.split(words[1:], [3 * words[0]])
    doc_ids, null_flags, lengths = header.reshape(3, -1)
    offsets = to_offsets(lengths)
    return pa.record_batch(
        {
            "doc_id": pa.array(doc_ids, mask=null_flags == 1),
            "start": segment["start"] + offsets[:-1],
            "n_tokens": lengths,
            "token_ids": serialize_token_ids(
                dac.decode(payload.view(dac.WORD_DTYPE)), offsets
            ),
        }
    )


class _PagedTokenReader:
    """Random access to a file's 64-bit words from ``base_offset`` onward. Pages are loaded lazily and cached."""

    def __init__(self, file: pa.NativeFile, base_offset: int):
        self._file = file
        self._origin = base_offset
        self._pages = {}

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        page_numbers, inverse = np.unique(indices // _PAGE_WORDS, return_inverse=True)
        pages = np.frombuffer(
            b"".join(map(self._page, page_numbers.tolist())), dac.WORD_DTYPE
        )
        return pages[
            inverse.reshape(indices.shape) * _PAGE_WORDS + indices % _PAGE_WORDS
        ]

    def _page(self, page_number: int) -> bytes:
        size = _PAGE_WORDS * dac.WORD_DTYPE.itemsize
        if page_number not in self._pages:
            self._pages[page_number] = self._file.read_at(
                size, self._origin + page_number * size
            ).ljust(size, b"\0")
        return self._pages[page_number]
