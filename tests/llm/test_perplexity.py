"""Tests for the Kneser-Ney language model and the perplexity-based quality classifier."""

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, xxhash64

from moodtape.llm import queries
from moodtape.llm.kneser_ney import (
    BEGIN,
    END,
    N_OUTCOMES,
    UNSEEN,
    KneserNeyModel,
    estimate_discounts,
    token_slots,
)
from moodtape.llm.perplexity_filter import (
    apply_quantile_thresholds,
    classify_by_perplexity,
)
from tests.comparing import assert_same_rows, to_records
from tests.llm.corpus import (
    documents,
    make_labels_df,
    make_edge_case_rows,
    prose,
    make_df,
)


class ReferenceKneserNeyModel:
    """In-memory, recursive reference implementation of interpolated modified Kneser-Ney."""

    def __init__(self, texts):
        counts = Counter(
            trigram
            for text in texts
            for trigram in self.trigrams(text)
            if UNSEEN not in trigram
        )
        self.followers = defaultdict(dict)
        self.discounts = {}
        for context_length in (2, 1, 0):
            counts_of_counts = Counter(counts.values())
            self.discounts[context_length] = estimate_discounts(
                [counts_of_counts[k] for k in (1, 2, 3, 4)]
            )
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)

    @staticmethod
    def trigrams(text):
        slots = token_slots(pa.array([text or ""]))[0].tolist()
        return list(zip(slots, slots[1:], slots[2:]))

    def probability(self, context, word):
        lower_order_prob = (
            self.probability(context[1:], word) if context else 1 / N_OUTCOMES
        )
        if not (next_word_counts := self.followers.get(context)):
            return lower_order_prob
        discounts = self.discounts[len(context)]
        count = next_word_counts.get(word, 0)
        backoff_mass = sum(discounts[min(n, 3)] for n in next_word_counts.values())
        return (
            count - discounts[min(count, 3)] + backoff_mass * lower_order_prob
        ) / sum(next_word_counts.values())

    def perplexity(self, text):
        return math.exp(
            -np.mean(
                [
                    math.log(self.probability(ngram[:2], ngram[2]))
                    for ngram in self.trigrams(text)
                ]
            )
        )


def test_token_slots_ignore_sentence_case_and_mark_repeated_words_unseen():
    slots, sizes = token_slots(pa.array(["The the, the. THE", ""]))
    word_slot, uppercase_slot = slots[2], slots[5]
    assert slots.tolist() == [
        BEGIN,
        BEGIN,
        word_slot,
        word_slot,
        UNSEEN,
        uppercase_slot,
        END,
        BEGIN,
        BEGIN,
        END,
    ]
    assert word_slot != uppercase_slot and sizes.tolist() == [5, 1]


def test_estimates_discounts_from_counts_of_counts():
    assert estimate_discounts([100, 50, 20, 10]) == pytest.approx([0, 0.5, 1.4, 2.0])
    assert estimate_discounts([5, 0, 0, 0]) == [0, 0.5, 1, 1.5]


@pytest.mark.parametrize(
    ("shard_size", "passes", "fan_out"), [(60, 3, 512), (1 << 20, 1, 512), (60, 1, 6)]
)
def test_sharded_joins_match_reference_perplexity(
    spark, tmp_path, shard_size, passes, fan_out
):
    training_texts = [prose(i, 120) for i in range(60)] + ["the the the the end", None]
    reference = ReferenceKneserNeyModel(training_texts)
    context = reference.trigrams("the of")[-1][:2]
    vocabulary = reference.followers[()]
    unseen_mass = (N_OUTCOMES - len(vocabulary)) * reference.probability(
        context, UNSEEN
    )
    assert sum(
        reference.probability(context, word) for word in vocabulary
    ) + unseen_mass == pytest.approx(1)

    texts = [
        training_texts[0],
        *(prose(-n, 10 * n) for n in range(1, 15)),
        "",
        None,
        "never seen 🙂",
        *["of the " * 50] * 30,
    ]
    KneserNeyModel.train(
        documents(spark, enumerate(training_texts)),
        str(tmp_path / "model"),
        shard_size,
        fan_out,
    )
    model = KneserNeyModel.load(spark, str(tmp_path / "model"))
    rows = [*enumerate(texts), *[(3, texts[3]), (4, texts[4])] * 20]
    scored_df = model.perplexities(
        documents(spark, rows).withColumnRenamed("doc_id", "row_key"), passes, fan_out
    )
    assert dict(scored_df.collect()) == pytest.approx(
        dict(enumerate(map(reference.perplexity, texts))), rel=1e-5
    )


def test_applies_quantile_threshold_per_language(spark):
    rows = [
        ("en", 10.0, True),
        ("en", 20.0, True),
        ("en", 39.0, None),
        ("en", 41.0, None),
        ("en", 80.0, False),
    ]
    rows += [
        ("de", 100.0, True),
        ("de", 200.0, True),
        ("de", 200.0, None),
        ("de", 900.0, False),
    ]
    rows += [(None, value, None) for value in (1.0, 2.0, 2.0, 3.0)]
    schema = pa.schema(
        [("lang", pa.string()), ("perplexity", pa.float64()), ("good", pa.bool_())]
    )
    classified_df = apply_quantile_thresholds(
        make_df(spark, rows, schema), default_quantile=0.5
    )
    kept_stats_df = (
        classified_df.filter("kept")
        .groupBy("lang", "keep_quantile")
        .agg(F.max("perplexity"), F.count("*"))
    )
    assert_same_rows(
        kept_stats_df,
        [("en", 0.6, 39.0, 3), ("de", 0.75, 200.0, 3), (None, 0.75, 2.0, 3)],
    )


def test_classifies_every_row_given_edge_case_documents_and_labels(spark, tmp_path):
    low_quality_rows = [
        (200 + n, text) for n in range(5) for text in [prose(n, 60).replace(" ", "$$ ")]
    ] + [(300, "the " * 80)]
    rows = (
        [(i, prose(i, 100)) for i in range(120)]
        + low_quality_rows
        + make_edge_case_rows()
    )
    labels_df = make_labels_df(
        spark,
        [
            *((n, 1) for n in range(100)),
            (200, 0),
            (201, 0),
            (201, 1),
            (None, 1),
            (202, None),
            (5, 1),
        ],
    )
    records = to_records(
        classify_by_perplexity(
            documents(spark, rows, clashing=True), labels_df, str(tmp_path / "model")
        )
    )
    rejected = Counter(row["doc_id"] for row in records if not row["kept"])
    assert len(records) == len(rows)
    assert rejected >= Counter([200, 201, 202, 203, 204, 300, 900, 901, 902, None])
    assert rejected <= Counter(
        [200, 201, 202, 203, 204, 300, 900, 901, 902, None, 903, 906]
    )


def test_keeps_all_rows_with_words_when_training_set_is_empty(spark, tmp_path):
    docs_df = documents(
        spark, [(1, "some words"), (2, "other words than those"), (3, None)]
    )
    classified_df = classify_by_perplexity(
        docs_df, make_labels_df(spark, []), str(tmp_path / "model")
    )
    assert_same_rows(
        classified_df.select("doc_id", "kept"), [(1, True), (2, True), (3, False)]
    )


def test_predictions_agree_with_holdout_labels(spark, large_data, tmp_path):
    docs_df, labels_df = (
        queries.read_table(spark, large_data, name) for name in ("documents", "labels")
    )
    is_holdout = xxhash64("doc_id") % 2 == 0
    classified_df = classify_by_perplexity(
        docs_df, labels_df.filter(~is_holdout), str(tmp_path / "model")
    )
    keep_rates = dict(
        classified_df.join(labels_df.filter(is_holdout), "doc_id")
        .groupBy("quality")
        .agg(avg(col("kept").cast("int")))
        .collect()
    )
    assert keep_rates[1] > 0.97 and keep_rates[0] < 0.25
