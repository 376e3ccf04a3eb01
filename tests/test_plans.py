"""Test the built-in queries on edge-case and empty tables."""

import pytest

from moodtape.plans.catalog import discover_queries
from moodtape.plans.statements import list_statement_names
from tests.odd_tables import make_edge_case_tables, write_tables

QUERIES = discover_queries()
QUERIES_WITH_SQL = sorted(QUERIES.keys() & list_statement_names())
# Queries whose reference SQL defines the output rows but not the model-fitted columns.
QUERIES_WITH_PARTIAL_SQL = {
    "burst_topics": "burst_hours",
    "learn_persona_judges": "held_out_verdicts",
    "learn_return_direction": "held_out_directions",
    "learn_sentiment_classifier": "held_out_labels",
    "market_regimes": "regime_points",
    "predictiveness_significance": "baseline_predictiveness",
}
# Reports that return a fixed number of rows, one per case, regardless of the input.
EMPTY_INPUT_ROW_COUNTS = {"signal_outcomes": 12, "persona_blend": 12}


@pytest.fixture(scope="module")
def odd_data(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), make_edge_case_tables(seed=0))


@pytest.fixture(scope="module")
def empty_data(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.mark.parametrize(
    "name", sorted(QUERIES.keys() - QUERIES_WITH_SQL - QUERIES_WITH_PARTIAL_SQL.keys())
)
def test_query_without_reference_sql_handles_edge_case_rows(spark, odd_data, name):
    assert QUERIES[name](spark, odd_data).toArrow().num_rows > 0


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_handles_empty_tables(spark, empty_data, name):
    assert QUERIES[name](
        spark, empty_data
    ).toArrow().num_rows == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
