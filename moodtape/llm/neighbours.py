"""Exact k-nearest-neighbour search using a block matrix join on 8-bit quantised vectors.

By the triangle inequality, the distance between two quantised vectors differs from the true distance by at most the sum
of their quantisation errors. Tiled integer dot products can therefore prune nearly all pairs without dropping a true
neighbour. The remaining candidates are rescored on the original vectors and merged in one top-k heap per query, first
within a block and then across blocks.
"""

import heapq
from collections.abc import Iterator
from functools import partial
from itertools import batched, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

_QUANTISATION_LEVELS = 127
_QUERY_TILE, _CORPUS_TILE = 256, 2048
_MAX_EXACT_VALUES = 1 << 20
# Relative to the vectors' squared norms; well above the floating-point error of the bounds.
_BOUND_TOLERANCE = 1e-12
_NEIGHBOURS_SCHEMA = pa.schema(
    [
        ("query_id", pa.int64()),
        ("rank", pa.int32()),
        ("vec_id", pa.int64()),
        ("score", pa.float64()),
    ]
)


class QuantisedVectors(NamedTuple):
    """Vectors approximated as ``codes * scales``, with each approximation's squared norm and L2 quantisation error."""

    codes: np.ndarray
    scales: np.ndarray
    squares: np.ndarray
    errors: np.ndarray


def find_nearest_neighbours(
    queries: DataFrame, corpus: DataFrame, k: int = 10, block_values: int = 1 << 19
) -> DataFrame:
    """Return each query's ``k`` nearest corpus rows by Euclidean distance.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. The result has ``query_id``, ``rank``,
    ``vec_id`` and ``score``. Each query block is compared with each corpus block once, and a block holds about
    ``block_values`` vector components. Ties are broken by the smaller ``vec_id``.

    Rows are dropped if the id is null, or the vector is null, empty or zero or has a null or non-finite component.
    A query is compared only with vectors of the same dimension and never with rows that share its id; a query with no
    candidates produces no rows. Duplicate corpus rows are kept. Queries are deduplicated by id and vector.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    query_df, n_query_blocks = _assign_blocks(
        _filter_valid_vectors(queries).distinct(), "query_block", block_values
    )
    corpus_df, n_corpus_blocks = _assign_blocks(
        _filter_valid_vectors(corpus), "corpus_block", block_values
    )
    query_df = query_df.withColumn("variant", xxhash64("embedding"))
    query_df = query_df.withColumn(
        "corpus_block", explode(sequence(lit(0), lit(n_corpus_blocks - 1)))
    )
    corpus_df = corpus_df.withColumn(
        "query_block", explode(sequence(lit(0), lit(n_query_blocks - 1)))
    )

    block_keys = ["query_block", "corpus_block"]
    block_results = (
        query_df.groupBy(*block_keys)
        .cogroup(corpus_df.groupBy(*block_keys))
        .applyInArrow(
            lambda query_block, corpus_block: _search_block(
                query_block, corpus_block, k
            ),
            "query_id long, variant long, scores array<double>, vec_ids array<long>",
        )
    )
    by_query = block_results.repartition("query_id", "variant").sortWithinPartitions(
        "query_id", "variant"
    )
    return by_query.mapInArrow(
        partial(_merge_block_results, k=k),
        "query_id long, rank int, vec_id long, score double",
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    is_finite = forall(
        "embedding", lambda value: value.isNotNull() & (F.abs(value) < float("inf"))
    )
    is_nonzero = exists("embedding", lambda value: value != 0)
    return (
        df.select(col("vec_id").cast("long"), "embedding")
        .dropna()
        .filter(is_finite & is_nonzero)
    )


def _assign_blocks(
    df: DataFrame, block_col: str, block_values: int
) -> tuple[DataFrame, int]:
    n_blocks = (df.agg(F.sum(size("embedding"))).first()[0] or 0) // block_values + 1
    return (
        df.withColumn(
            block_col, pmod(xxhash64("vec_id", "embedding"), lit(n_blocks)).cast("int")
        ),
        n_blocks,
    )


def quantise(vectors: np.ndarray) -> QuantisedVectors:
    """Quantise to int8 by scaling each vector's largest absolute component to 127 and rounding."""
    scales = np.maximum(
        np.abs(vectors).max(axis=1) / _QUANTISATION_LEVELS, np.finfo(np.float64).tiny
    )
    codes = np.rint(vectors / scales[:, None]).astype(np.int8)
    dequantised = codes * scales[:, None]
    return QuantisedVectors(
        codes,
        scales,
        np.square(dequantised).sum(axis=1),
        np.linalg.norm(vectors - dequantised, axis=1),
    )


def distance_bounds(
    queries: QuantisedVectors, corpus: QuantisedVectors
) -> tuple[np.ndarray, np.ndarray]:
    """Return lower and upper bounds on every pairwise distance, using the dot products of the quantised codes."""
    # NumPy matmul is only fast for floats, so pick a float dtype wide enough to hold the integer dot products exactly.
    dtype = (
        np.float32
        if queries.codes.shape[1] * _QUANTISATION_LEVELS**2 < 2**24
        else np.float64
    )
    dot_products = queries.codes.astype(dtype) @ corpus.codes.astype(dtype).T
    sq_norm_sums = np.add.outer(queries.squares, corpus.squares)
    estimates = np.sqrt(
        np.maximum(
            sq_norm_sums - 2 * np.outer(queries.scales, corpus.scales) * dot_products, 0
        )
    )
    margins = np.add.outer(
        *(
            side.errors + np.sqrt(_BOUND_TOLERANCE * side.squares)
            for side in (queries, corpus)
        )
    )
    return estimates - margins, estimates + margins


class _TopKHeap:
    """Bounded max-heap that keeps the ``k`` nearest candidates, with the farthest at the root."""

    def __init__(self, k: int):
        self._k, self._heap = k, []

    @property
    def reach(self) -> float:
        """The pruning threshold: the k-th smallest distance so far, or infinity until the heap is full."""
        return -self._heap[0][0] if len(self._heap) == self._k else np.inf

    def offer(self, score: float, vec_id: int) -> None:
        push = heapq.heappush if len(self._heap) < self._k else heapq.heappushpop
        push(self._heap, (-score, -vec_id))

    def ranked(self) -> list[tuple[float, int]]:
        return sorted((-score, -vec_id) for score, vec_id in self._heap)


def _iter_tiles(
    block: pa.Table, tile_size: int
) -> Iterator[tuple[pa.Table, np.ndarray, QuantisedVectors]]:
    """Yield tiles of up to ``tile_size`` rows of equal dimension, with their original and quantised vectors."""
    dims = block["embedding"].combine_chunks().value_lengths().to_numpy()
    for dim in np.unique(dims):
        same_dim_rows = block.filter(dims == dim)
        for start in range(0, len(same_dim_rows), tile_size):
            tile = same_dim_rows.slice(start, tile_size)
            vectors = (
                tile["embedding"]
                .combine_chunks()
                .flatten()
                .to_numpy()
                .astype(np.float64)
                .reshape(-1, dim)
            )
            yield tile, vectors, quantise(vectors)


def _search_block(queries: pa.Table, corpus: pa.Table, k: int) -> pa.Table:
    corpus_tiles = list(_iter_tiles(corpus.sort_by("vec_id"), _CORPUS_TILE))
    results = []
    for query_tile, query_vectors, query_codes in _iter_tiles(queries, _QUERY_TILE):
        query_ids, heaps = query_tile["vec_id"].to_numpy(), [
            _TopKHeap(k) for _ in range(len(query_tile))
        ]
        for corpus_tile, corpus_vectors, corpus_codes in corpus_tiles:
            if corpus_vectors.shape[1] != query_vectors.shape[1]:
                continue
            corpus_ids = corpus_tile["vec_id"].to_numpy()
            not_self = query_ids[:, None] != corpus_ids
            lower, upper = distance_bounds(query_codes, corpus_codes)
            thresholds = np.array([heap.reach for heap in heaps])
            if len(corpus_ids) >= k:
                thresholds = np.fmin(
                    thresholds,
                    np.partition(np.where(not_self, upper, np.inf), k - 1, axis=1)[
                        :, k - 1
                    ],
                )
            candidates = np.argwhere(not_self & ~(lower > thresholds[:, None]))
            for pairs in np.array_split(
                candidates,
                len(candidates) * corpus_vectors.shape[1] // _MAX_EXACT_VALUES + 1,
            ):
                scores = np.sqrt(
                    np.square(
                        query_vectors[pairs[:, 0]] - corpus_vectors[pairs[:, 1]]
                    ).sum(axis=1)
                )
                in_range = scores <= thresholds[pairs[:, 0]]
                for (query_idx, corpus_idx), score in zip(
                    pairs[in_range].tolist(), scores[in_range].tolist()
                ):
                    heaps[query_idx].offer(score, int(corpus_ids[corpus_idx]))
        for query_id, variant, heap in zip(
            query_ids.tolist(), query_tile["variant"].to_pylist(), heaps
        ):
            if ranked := heap.ranked():
                scores, vec_ids = zip(*ranked)
                results.append(
                    {
                        "query_id": query_id,
                        "variant": variant,
                        "scores": scores,
                        "vec_ids": vec_ids,
                    }
                )
    list_fields = [
        ("scores", pa.list_(pa.float64())),
        ("vec_ids", pa.list_(pa.int64())),
    ]
    return pa.Table.from_pylist(
        results,
        pa.schema([("query_id", pa.int64()), ("variant", pa.int64()), *list_fields]),
    )


def _merge_block_results(
    batches: Iterator[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    def iter_top_k() -> Iterator[tuple]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for (query_id, _), block_results in groupby(
            rows, itemgetter("query_id", "variant")
        ):
            heap = _TopKHeap(k)
            for result in block_results:
                for score, vec_id in zip(result["scores"], result["vec_ids"]):
                    heap.offer(score, vec_id)
            yield from (
                (query_id, rank, vec_id, score)
                for rank, (score, vec_id) in enumerate(heap.ranked(), 1)
            )

    return (
        pa.record_batch(list(map(list, zip(*rows))), schema=_NEIGHBOURS_SCHEMA)
        for rows in batched(iter_top_k(), 10_000)
    )
