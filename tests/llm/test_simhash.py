"""Tests for SimHash fingerprints, covering masks and near-duplicate grouping."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from moodtape.llm import queries
from moodtape.llm.simhash import (
    covering_masks,
    drop_near_duplicates,
    build_fingerprint_edges,
    compute_simhash_groups,
)
from tests.comparing import assert_same_rows, to_records, to_sorted_tuples
from tests.llm.corpus import documents, make_edge_case_rows, prose, words


def reference_simhash(text):
    tokens = words((text or "").encode().lower().decode())
    shingles = (
        [tokens[start : start + 3] for start in range(max(len(tokens) - 2, 1))]
        if tokens
        else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def groups(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def find_near_duplicate_pairs(fingerprints):
    return [
        (left, right)
        for left, right in combinations(set(fingerprints), 2)
        if ((left ^ right) % 2**64).bit_count() <= 3
    ]


def brute_force_clusters(rows):
    fingerprints = [reference_simhash(row[1]) for row in rows]
    group_ids = groups(fingerprints, find_near_duplicate_pairs(fingerprints))

    def get_min_doc_id(fingerprint):
        doc_ids = (
            row[0]
            for row, other in zip(rows, fingerprints)
            if group_ids[other] == group_ids[fingerprint]
        )
        return min((doc_id for doc_id in doc_ids if doc_id is not None), default=None)

    return [
        (row[0], f"{fingerprint:016x}", get_min_doc_id(fingerprint))
        for row, fingerprint in zip(rows, fingerprints)
    ]


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_every_combination_of_differing_bits_has_a_disjoint_mask(radius):
    masks = covering_masks(radius)
    for bits in combinations([1 << bit for bit in range(64)], radius):
        assert any(mask & sum(bits) == 0 for mask in masks)


def test_split_bucket_has_at_most_fifteen_unmasked_bits():
    refined_masks = [
        mask | submask
        for mask in covering_masks(3)
        for submask in covering_masks(3, 2**64 - 1 - mask)
    ]
    assert min(mask.bit_count() for mask in refined_masks) >= 64 - 15


@pytest.mark.parametrize("max_bucket", [2, 4096])
def test_connected_components_match_all_pairs_with_or_without_bucket_splitting(
    spark, max_bucket
):
    rng, fingerprints = random.Random(5), set()
    for walk in range(60):
        fingerprint = rng.getrandbits(64)
        for _ in range(400 if walk == 0 else 12):
            fingerprint ^= sum(
                1 << bit
                for bit in rng.sample(
                    range(16 if walk == 0 else 64), rng.choice([3, 3, 4])
                )
            )
            fingerprints.add(fingerprint)
    signed = np.array(list(fingerprints), np.uint64).view(np.int64).tolist()
    edges = to_sorted_tuples(
        build_fingerprint_edges(
            spark.createDataFrame(pa.table({"fingerprint": signed})), 3, max_bucket
        )
    )
    assert groups(signed, edges) == groups(signed, find_near_duplicate_pairs(signed))


def test_edge_cases_match_brute_force_and_dedup_keeps_one_row_per_group(spark):
    base_words = prose(1, 1500).split()
    near_duplicates = [
        (10 + n, " ".join([*base_words[:n], "EDIT", *base_words[n + 1 :]]).upper())
        for n in range(0, 800, 100)
    ]
    rows = [
        (5, " ".join(base_words)),
        *near_duplicates,
        *((1000 + n, "a hot group of copies") for n in range(200)),
        *make_edge_case_rows(),
    ]
    docs_df = documents(spark, rows, clashing=True)
    expected = brute_force_clusters(rows)
    assert len({fingerprint for _, fingerprint, group in expected if group == 5}) > 1
    assert_same_rows(compute_simhash_groups(docs_df), expected)

    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    fingerprints = [int(fingerprint, 16) for _, fingerprint, _ in expected]
    group_ids = groups(fingerprints, find_near_duplicate_pairs(fingerprints))
    retained = [
        (group_ids[reference_simhash(row["text"])], row["doc_id"])
        for row in to_records(deduplicated_df)
    ]
    assert sorted(retained) == sorted(
        {
            (group_ids[fingerprint], row[2])
            for fingerprint, row in zip(fingerprints, expected)
        }
    )


def test_empty_input_returns_no_groups(spark):
    assert compute_simhash_groups(documents(spark, [])).count() == 0


def test_query_matches_brute_force(spark, tiny_data):
    rows = to_sorted_tuples(
        queries.read_table(spark, tiny_data, "documents").select("doc_id", "text")
    )
    assert_same_rows(
        queries.near_duplicate_groups(spark, tiny_data), brute_force_clusters(rows)
    )
