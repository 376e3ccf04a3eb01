"""Tests for text statistics, the label model and rule-based quality classification."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import avg, col

from moodtape.llm import queries
from moodtape.llm.quality_rules import LabelModel, classify_by_quality_rules
from moodtape.llm.text_statistics import text_statistics
from tests.comparing import assert_same_rows, to_records
from tests.llm.corpus import documents, make_edge_case_rows, prose, words

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def brute_force(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    windows = list(zip(*(tokens[offset:] for offset in range(8))))
    window_counts = Counter(windows)
    repeated = {
        start + offset
        for start, window in enumerate(windows)
        if window_counts[window] > 1
        for offset in range(8)
    }
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


@settings(database=None, deadline=None, max_examples=200)
@given(
    st.lists(
        st.lists(
            st.sampled_from(["a ", "a a a a ", "b# é🙂 ", "\n", "\r\n", " \n", " "]),
            max_size=30,
        ).map("".join),
        min_size=1,
    )
)
def test_counts_match_brute_force(texts):
    stats = text_statistics(pa.array(["sliced off", *texts])[1:]).to_pylist()
    assert [tuple(row[name] for name in COUNT_COLUMNS) for row in stats] == list(
        map(brute_force, texts)
    )


def test_label_model_recovers_accuracies_without_labels_and_beats_majority_vote():
    rng = np.random.default_rng(2)
    good_accuracy = np.array([0.98, 0.95, 0.7, 0.6, 0.65])
    bad_accuracy = np.array([0.95, 0.9, 0.6, 0.7, 0.55])
    true_labels = np.where(rng.random((40_000, 1)) < 0.75, 1, -1)
    is_correct = rng.random((40_000, 5)) < np.where(
        true_labels > 0, good_accuracy, bad_accuracy
    )
    votes = np.where(is_correct, true_labels, -true_labels) * (
        rng.random((40_000, 5)) < 0.8
    )
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.good_share == pytest.approx(0.75, abs=0.02)
    assert [*model.accuracy_on_good, *model.accuracy_on_bad] == pytest.approx(
        [*good_accuracy, *bad_accuracy], abs=0.03
    )
    intercept, positive_weights, negative_weights = model.log_odds()
    predictions = np.sign(
        intercept + (votes > 0) @ positive_weights + (votes < 0) @ negative_weights
    )
    assert (predictions == true_labels[:, 0]).mean() > (
        np.sign(votes.sum(axis=1) + 0.5) == true_labels[:, 0]
    ).mean() + 0.03


def test_single_negative_vote_is_outvoted_and_edge_case_counts_match_brute_force(spark):
    duplicate_lines_text = prose(70, 90) + "\nthe end." * 3
    rows = [(i, prose(i, 100)) for i in range(60)] + [
        (70, duplicate_lines_text),
        *make_edge_case_rows(),
    ]
    rows += [(100 + i, prose(i, 100).replace(" ", "### ")) for i in range(10)]
    classified_df = classify_by_quality_rules(documents(spark, rows, clashing=True))
    assert_same_rows(
        classified_df.select("doc_id", *COUNT_COLUMNS),
        [(row[0], *brute_force(row[1])) for row in rows],
    )
    by_id = {
        row["doc_id"]: row
        for row in to_records(classified_df.filter("doc_id IS NOT NULL"))
    }
    assert by_id[70]["votes"].count(-1) == 1
    assert {doc_id for doc_id, row in by_id.items() if row["base_failed"]} == {
        900,
        901,
        902,
        903,
        904,
        906,
    }
    assert {
        doc_id
        for doc_id, row in by_id.items()
        if not (row["kept"] or row["base_failed"])
    } == set(range(100, 110))


def test_keeps_entire_clean_corpus_and_handles_empty_input(spark):
    clean_df = documents(spark, [(i, prose(i, 40 + i)) for i in range(300)])
    assert classify_by_quality_rules(clean_df).filter("kept").count() == 300
    assert classify_by_quality_rules(documents(spark, [])).count() == 0


def test_predictions_agree_with_holdout_labels(spark, large_data):
    classified_df = queries.rule_verdicts(spark, large_data).join(
        queries.read_table(spark, large_data, "labels"), "doc_id"
    )
    min_length_df = classified_df.filter("n_words >= 20")
    keep_rates = dict(
        min_length_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert keep_rates[1] > 0.95 and keep_rates[0] < 0.25
