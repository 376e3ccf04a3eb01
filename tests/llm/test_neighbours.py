"""Tests for nearest neighbour search over blocks of quantised vectors."""

import numpy as np
import pyarrow as pa
import pytest

from moodtape.llm import queries
from moodtape.llm.neighbours import distance_bounds, find_nearest_neighbours, quantise
from tests.comparing import assert_same_rows
from tests.llm.corpus import run_sql, make_df

VECTOR_SCHEMA = pa.schema(
    [("vec_id", pa.int64()), ("embedding", pa.list_(pa.float32()))]
)


def brute_force_neighbours(query_rows, rows):
    for query_id, query in query_rows:
        candidates = [
            (vec_id, np.array(vector))
            for vec_id, vector in rows
            if vec_id != query_id and len(vector) == len(query)
        ]
        ranked = sorted(
            (float(np.sqrt(np.square(vector - query).sum())), vec_id)
            for vec_id, vector in candidates
        )
        yield from (
            (query_id, rank, vec_id, distance)
            for rank, (distance, vec_id) in enumerate(ranked[:10], 1)
        )


@pytest.mark.parametrize("length", [1, 64, 2000])
def test_distance_bounds_hold_at_any_magnitude(length):
    rng = np.random.default_rng(length)
    vectors = rng.normal(size=(80, length)) * 10.0 ** rng.integers(-30, 30, (80, 1))
    lower, upper = distance_bounds(quantise(vectors), quantise(vectors))
    exact_distances = np.linalg.norm(vectors[:, None] - vectors, axis=2)
    assert (lower <= exact_distances).all() and (exact_distances <= upper).all()


def test_distance_bounds_prune_nearly_all_pairs():
    vectors = np.random.default_rng(0).normal(size=(2050, 64))
    lower, upper = distance_bounds(quantise(vectors[:50]), quantise(vectors[50:]))
    assert (lower <= np.sort(upper, axis=1)[:, [9]]).mean() < 0.02


def test_matches_brute_force_across_blocks_with_ties_and_invalid_rows(spark):
    rng = np.random.default_rng(7)
    rows = list(enumerate(rng.normal(size=(5000, 8)).astype(np.float32).tolist()))
    dense_cluster = [
        (
            5000 + n,
            (np.float32(1) + rng.normal(size=8).astype(np.float32) / 1e4).tolist(),
        )
        for n in range(300)
    ]
    rows += [
        *dense_cluster,
        *((6000 + n, rows[0][1]) for n in range(300)),
        rows[100],
        (7000, [1.0, 2.0]),
        (7001, [4.0, 6.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0] * 8,
        [None] + [1.0] * 7,
        [float("nan")] * 8,
        [float("-inf")] + [1.0] * 7,
    ]
    invalid_rows = [
        (None, rows[200][1]),
        *((8000 + 100 * n, vector) for n, vector in enumerate(invalid_vectors)),
    ]
    vectors = make_df(spark, rows + invalid_rows, VECTOR_SCHEMA, clashing=True)
    expected = list(
        brute_force_neighbours(
            {vec_id: vector for vec_id, vector in rows if vec_id % 100 == 0}.items(),
            rows,
        )
    )
    for block_values in (300, 1 << 19):
        actual = find_nearest_neighbours(
            vectors.filter("vec_id % 100 = 0"), vectors, block_values=block_values
        )
        assert_same_rows(actual, expected)


def test_returns_no_rows_without_queries_or_candidates(spark):
    single_df = make_df(spark, [(0, [1.0])], VECTOR_SCHEMA)
    empty_df = make_df(spark, [], VECTOR_SCHEMA)
    assert [
        find_nearest_neighbours(*inputs).count()
        for inputs in [
            (single_df, single_df),
            (single_df, empty_df),
            (empty_df, single_df),
        ]
    ] == [0, 0, 0]


def test_query_matches_reference_sql(spark, small_data):
    assert_same_rows(
        queries.nearest_vectors(spark, small_data),
        run_sql(small_data, queries.NEAREST_VECTORS_SQL),
    )
