"""Tests for removing passages that already appear in earlier documents."""

import math
import random

import pytest

from moodtape.llm import queries
from moodtape.llm.passages import remove_repeated_passages
from tests.comparing import assert_same_rows
from tests.llm.corpus import documents, make_edge_case_rows, prose, run_sql, words


def brute_force_dedup_passages(rows, width):
    tokenized = [
        (math.inf if row[0] is None else row[0], words(row[1])) for row in rows
    ]
    first_doc_ids = {}
    for doc_id, tokens in tokenized:
        for window in zip(*(tokens[offset:] for offset in range(width))):
            first_doc_ids[window] = min(doc_id, first_doc_ids.get(window, doc_id))
    for row, (doc_id, tokens) in zip(rows, tokenized):
        repeat_starts = [
            n
            for n in range(len(tokens) - width + 1)
            if first_doc_ids[tuple(tokens[n : n + width])] < doc_id
        ]
        removed = {start + offset for start in repeat_starts for offset in range(width)}
        yield row[0], len(tokens), len(removed), " ".join(
            word for n, word in enumerate(tokens) if n not in removed
        )


def test_removes_only_full_windows_seen_in_earlier_documents(spark):
    rows = [
        (1, "a b c d a b c"),
        (2, "x a  b\nc y b c"),
        (3, "x a b q c y b"),
        (4, "A b c"),
    ]
    expected = [
        (1, 7, 0, "a b c d a b c"),
        (2, 7, 3, "x y b c"),
        (3, 7, 6, "q"),
        (4, 3, 0, "A b c"),
    ]
    assert_same_rows(
        remove_repeated_passages(documents(spark, rows), width=3), expected
    )


@pytest.mark.parametrize(
    ("width", "alphabet", "shard_bytes"),
    [(2, 26, 400), (5, 4, 900), (13, 2, 700), (13, 2, 10**6)],
)
def test_overlapping_repeats_match_brute_force_across_shard_sizes(
    spark, width, alphabet, shard_bytes
):
    rng = random.Random(width)
    texts = [
        " ".join(chr(97 + rng.randrange(alphabet)) for _ in range(rng.randrange(70)))
        for _ in range(200)
    ]
    rows = [
        (rng.randrange(150), text)
        for text in [*texts, "a " * 90, "a " * 20, "a b " * 30, "b a " * 30]
    ]
    assert_same_rows(
        remove_repeated_passages(documents(spark, rows), width, shard_bytes),
        brute_force_dedup_passages(rows, width),
    )


@pytest.mark.parametrize("fan_out", [512, 3])
def test_edge_cases_and_skewed_passage_match_brute_force(spark, fan_out):
    passage = prose(0, 80).split()
    rows = [
        (500 - n, f"{prose(n, 20)} {' '.join(passage[n % 30 : 80 - n % 17])} end")
        for n in range(1, 150)
    ]
    rows += [*make_edge_case_rows(), (950, prose(905, 40_000))]
    cleaned_df = remove_repeated_passages(
        documents(spark, rows, clashing=True), shard_bytes=50_000, fan_out=fan_out
    )
    assert_same_rows(cleaned_df, brute_force_dedup_passages(rows, 13))


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).count() == 0


def test_query_matches_reference_sql_and_scans_input_once(spark, small_data):
    removals_df = queries.passage_removals(spark, small_data)
    assert_same_rows(removals_df, run_sql(small_data, queries.PASSAGE_REMOVALS_SQL))
    final_plan = (
        removals_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert final_plan.count("FileScan") == 1
