"""SimHash near-duplicate detection, using covering locality-sensitive hashing to find every close pair.

See Pagh, "Locality-Sensitive Hashing without False Negatives" (2016). Only distinct fingerprints are compared, so a
group of exact duplicates costs the same as one document.
"""

import random
from collections.abc import Iterator
from functools import partial
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    isnull,
    lower,
    lpad,
    monotonically_increasing_id,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from moodtape.functions.columns import array_literal
from moodtape.llm.rows import replicate_rows, row_key
from moodtape.llm.texts import as_bytes, apply_text_udf, to_offsets
from moodtape.operators.components import connected_components
from moodtape.operators.joins import broadcast_if_small
from moodtape.operators.salting import (
    SALT_COLUMN,
    explode_salts,
    compute_salt,
    collect_salts,
    with_group_aggregates,
)
from moodtape.sources.workspace import materialize

_SEED = 42
_ALL_BITS = 2**64 - 1
_MAX_PENDING_EDGES = 1_000_000


def compute_simhash_groups(
    docs: DataFrame, shingle: int = 3, radius: int = 3, max_bucket_size: int = 4096
) -> DataFrame:
    """Return each row's ``doc_id``, hexadecimal ``fingerprint`` and ``component_id``, the smallest id in its group.

    Groups are the connected components of fingerprints within Hamming distance ``radius``. A bucket with more than
    ``max_bucket_size`` distinct fingerprints is split further, without introducing false negatives.

    A null text or one without words has fingerprint zero, and a text shorter than ``shingle`` words is a single
    shingle. Rows with a null or duplicate id each get their own result; ``component_id`` is null only if every id in
    the group is null. Other columns are ignored, and empty input produces empty output.
    """
    fingerprint = lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    grouped = _with_component_representatives(docs, shingle, radius, max_bucket_size)
    return grouped.select(
        "doc_id", fingerprint, col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle: int = 3, radius: int = 3, max_bucket_size: int = 4096
) -> DataFrame:
    """Keep exactly one full row per :func:`compute_simhash_groups` group, choosing the smallest id (nulls last)."""
    grouped = _with_component_representatives(docs, shingle, radius, max_bucket_size)
    is_representative = (col("serial") == col("leader.serial")).cast("long")
    return replicate_rows(
        docs, row_key(), grouped.select("row_key", is_representative.alias("copies"))
    )


def _with_component_representatives(
    docs: DataFrame, shingle: int, radius: int, max_bucket_size: int
) -> DataFrame:
    if shingle < 1 or radius < 0:
        raise ValueError(
            "The shingle length must be at least 1 and the radius at least 0."
        )
    fingerprint = apply_text_udf(
        partial(fingerprints, shingle=shingle), pa.int64()
    ).alias("fingerprint")
    rows = materialize(
        docs.select(
            "doc_id",
            row_key(),
            monotonically_increasing_id().alias("serial"),
            fingerprint,
        )
    )
    rows = rows.withColumn(SALT_COLUMN, compute_salt("serial"))
    sort_key = struct(isnull("doc_id").alias("unnamed"), "doc_id", "row_key", "serial")
    distinct = materialize(
        rows.groupBy("fingerprint").agg(F.min(sort_key).alias("first"), collect_salts())
    )

    components = connected_components(
        build_fingerprint_edges(distinct.select("fingerprint"), radius, max_bucket_size)
    )
    labelled = distinct.join(components, col("fingerprint") == col("node"), "left")
    labelled = labelled.withColumn("component", coalesce("component", "fingerprint"))
    representatives = with_group_aggregates(
        labelled, ["component"], "fingerprint", F.min("first").alias("leader")
    )
    return rows.join(explode_salts(representatives), ["fingerprint", SALT_COLUMN])


def fingerprints(texts: pa.Array, shingle: int) -> pa.Array:
    """Compute each text's SimHash as a signed integer: the bits set in over half of its shingles' XXH64 hashes."""
    counts = []

    def iter_shingles(text: bytes) -> Iterator[bytes]:
        words = text.lower().split()
        width = min(shingle, len(words))
        counts.append(len(words) - width + 1 if words else 0)
        return map(b" ".join, zip(*(words[offset:] for offset in range(width))))

    all_shingles = chain.from_iterable(map(iter_shingles, as_bytes(texts)))
    hashes = np.fromiter(map(xxh64_intdigest, all_shingles, repeat(_SEED)), "<u8")
    sizes = np.array(counts, np.int64)
    non_empty = np.flatnonzero(sizes)
    starts = to_offsets(sizes)[non_empty]
    result = np.zeros(len(texts), np.uint64)
    for byte_index, byte_plane in enumerate(
        np.ascontiguousarray(hashes.view(np.uint8).reshape(-1, 8).T)
    ):
        for bit in range(8):
            bit_counts = np.add.reduceat(
                (byte_plane >> bit) & 1, starts, dtype=np.int64
            )
            result[non_empty[2 * bit_counts > sizes[non_empty]]] |= 1 << (
                8 * byte_index + bit
            )
    return pa.array(result.view(np.int64))


def covering_masks(radius: int, free_bits: int = _ALL_BITS) -> list[int]:
    """Build ``2 ** (radius + 1) - 1`` masks over ``free_bits`` such that any ``radius`` bits are excluded by some mask.

    Each bit gets a label of ``radius + 1`` bits, and mask ``v`` keeps the bits whose label has odd parity under ``v``.
    For any ``radius`` labels, some non-zero ``v`` is orthogonal to all of them. Each mask keeps about half of the bits.
    """
    bits = [bit for bit in range(64) if free_bits >> bit & 1]
    vectors = list(range(1, 2 ** (radius + 1)))
    labels = random.Random(_SEED).sample(vectors, len(vectors))
    return [
        sum(
            ((labels[index % len(labels)] & vector).bit_count() & 1) << bit
            for index, bit in enumerate(bits)
        )
        for vector in vectors
    ]


def build_fingerprint_edges(
    distinct_fingerprints: DataFrame, radius: int, max_bucket_size: int
) -> DataFrame:
    """Build ``fingerprint`` edges with the same connected components as all pairs within Hamming distance ``radius``.

    A bucket's members agree on the masked bits, so an oversized bucket is split with a second covering family over
    the remaining bits, and every close pair still shares at least one sub-bucket. That leaves a quarter of the bits
    free, which bounds the bucket size regardless of data skew: at radius 3, to 2 ** 15 fingerprints.
    """
    masks = covering_masks(radius)
    refined_masks = [
        [mask | submask for submask in covering_masks(radius, _ALL_BITS ^ mask)]
        for mask in masks
    ]
    masks_col = array_literal(
        np.array(masks, np.uint64).view(np.int64).tolist(), "array<long>"
    )
    refined_masks_col = array_literal(
        np.array(refined_masks, np.uint64).view(np.int64).tolist(), "array<array<long>>"
    )
    bucket = xxhash64("mask", col("fingerprint").bitwiseAND(col("mask"))).alias(
        "bucket"
    )

    entries = distinct_fingerprints.select(
        "fingerprint", posexplode(masks_col).alias("table", "mask")
    ).select("*", bucket)
    collisions = materialize(entries.groupBy("bucket").count().filter("count > 1"))
    bucket_masks = when(
        col("count") > max_bucket_size, get(refined_masks_col, "table")
    ).otherwise(array("mask"))
    members = entries.join(broadcast_if_small(collisions), "bucket").select(
        "fingerprint", explode(bucket_masks).alias("mask")
    )
    buckets = members.groupBy(bucket).agg(collect_list("fingerprint").alias("members"))

    def emit_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_spanning_edges(batch["members"], radius) for batch in batches)

    return (
        buckets.filter(size("members") > 1)
        .select("members")
        .mapInArrow(emit_edges, "one long, other long")
    )


def _spanning_edges(buckets: pa.ListArray, radius: int) -> pa.RecordBatch:
    """Compare all pairs within each bucket, and link each fingerprint only to the smallest one in its component."""
    values = buckets.flatten().to_numpy()
    sizes = buckets.value_lengths().to_numpy()
    bucket_ends = np.repeat(np.cumsum(sizes), sizes)
    distinct, nodes = np.unique(values, return_inverse=True)
    roots = np.arange(len(distinct))
    positions = np.arange(len(values))
    pending = []
    n_pending = 0
    max_size = sizes.max(initial=0)
    for offset in range(1, max_size):
        positions = positions[positions + offset < bucket_ends[positions]]
        matches = positions[
            np.bitwise_count(
                (values[positions] ^ values[positions + offset]).view(np.uint64)
            )
            <= radius
        ]
        pending.append(nodes[np.stack([matches, matches + offset])])
        n_pending += len(matches)
        if n_pending > _MAX_PENDING_EDGES or offset == max_size - 1:
            roots = _union_components(roots, np.concatenate(pending, axis=1))
            pending = []
            n_pending = 0
    non_roots = np.flatnonzero(roots != np.arange(len(roots)))
    return pa.record_batch(
        {"one": distinct[non_roots], "other": distinct[roots[non_roots]]}
    )


def _union_components(roots: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Merge ``edges`` into the union-find array ``roots``, and return the smallest node in each node's component."""
    while (edges := edges[:, roots[edges[0]] != roots[edges[1]]]).size:
        endpoint_roots = roots[edges]
        np.minimum.at(roots, endpoint_roots.max(axis=0), endpoint_roots.min(axis=0))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
    return roots
