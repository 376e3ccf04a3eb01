"""Tests for source mixing with systematic sampling."""

from collections import Counter, defaultdict

import pytest

from moodtape.llm import queries
from moodtape.llm.mixing import assign_cyclic_weights, mix_documents, plan_mix
from moodtape.session import session_settings
from tests.comparing import assert_same_rows, to_records
from tests.llm.corpus import documents, make_edge_case_rows, prose, words


def group_by_source(plan):
    rows_by_source = defaultdict(list)
    for row in to_records(plan):
        rows_by_source[row["source"]].append(row)
    return rows_by_source


def assert_near_targets(rows_by_source):
    for rows in rows_by_source.values():
        assert rows[0]["source_size"] == sum(row["size"] for row in rows)
        assert abs(sum(row["taken"] for row in rows) - rows[0]["target"]) <= max(
            row["size"] for row in rows
        )
        expected_copies = rows[0]["target"] / max(rows[0]["source_size"], 1)
        assert abs(sum(row["copies"] for row in rows) - expected_copies * len(rows)) < 1
        assert all(
            abs(row["copies"] - expected_copies) < 1 and row["taken"] <= 3 * row["size"]
            for row in rows
        )


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    docs = documents(
        spark, [(1, "", "en", source) for source in [None, "🙂", "￮", "a", "B", "B"]]
    )
    assert_same_rows(
        assign_cyclic_weights(docs),
        [("B", 1.0), ("a", 2.0), ("￮", 3.0), ("🙂", 1.0), (None, 2.0)],
    )


def test_redistributes_excess_until_no_target_exceeds_its_cap(spark):
    doc_counts = {"a": 85, "b": 14, "c": 1}
    docs = documents(
        spark,
        [
            (n, "w " * 10, "en", source)
            for source, count in doc_counts.items()
            for n in range(count)
        ],
    )
    rows_by_source = group_by_source(plan_mix(docs, assign_cyclic_weights(docs)))
    # Source b initially gets 333 of the 1000 words and only exceeds its cap of 420 after c's excess is redistributed.
    assert {source: rows[0]["target"] for source, rows in rows_by_source.items()} == {
        "a": 550,
        "b": 420,
        "c": 30,
    }
    assert_near_targets(rows_by_source)


def test_excludes_unweighted_sources_even_if_budget_is_not_met(spark):
    docs = documents(
        spark, [(1, "w " * 90, "en", "a"), (2, "w", "en", "b"), (3, "w", "en", "c")]
    )
    weights = spark.createDataFrame(
        [("b", 1.0), ("c", float("nan")), ("absent", 5.0)],
        "source string, weight double",
    )
    assert_same_rows(
        plan_mix(docs, weights).select("doc_id", "copies"), [(1, 0), (2, 3), (3, 0)]
    )


def test_plan_is_deterministic_and_mix_matches_plan_for_edge_case_rows(spark):
    rows = [(n, prose(n, 1 + n % 40), "en", "hot") for n in range(300)] + [
        (300, "", "en", "blank"),
        *make_edge_case_rows(),
    ]
    docs = documents(spark, rows, clashing=True)
    weights = assign_cyclic_weights(docs)
    plan = plan_mix(docs, weights, share=0.3)
    assert_same_rows(
        plan.select("doc_id", "size"), [(row[0], len(words(row[1]))) for row in rows]
    )
    assert_near_targets(group_by_source(plan))
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert_same_rows(plan_mix(docs.repartition(5), weights, share=0.3), plan)

    mixed_df = mix_documents(docs, plan)
    planned_copies = Counter()
    for row in to_records(plan):
        planned_copies[row["doc_id"], row["size"]] += row["copies"]
    assert mixed_df.columns == docs.columns
    assert (
        Counter(
            (row["doc_id"], len(words(row["text"]))) for row in to_records(mixed_df)
        )
        == +planned_copies
    )


def test_empty_input_returns_empty_mix(spark):
    docs = documents(spark, [])
    assert mix_documents(docs, plan_mix(docs, assign_cyclic_weights(docs))).count() == 0


def test_query_targets_sum_to_total_word_count(spark, small_data):
    rows_by_source = group_by_source(queries.source_mix(spark, small_data))
    assert_near_targets(rows_by_source)
    first_rows = [rows[0] for rows in rows_by_source.values()]
    assert sum(row["target"] for row in first_rows) == pytest.approx(
        sum(row["source_size"] for row in first_rows)
    )
