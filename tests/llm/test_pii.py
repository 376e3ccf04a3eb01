"""Tests for PII detection and redaction. All addresses, numbers and keys here are synthetic."""

import hashlib
import re
import time

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from moodtape.llm import queries
from moodtape.llm.boosting import BoostedTrees, sigmoid
from moodtape.llm.pii import (
    SpanModel,
    detect_pii,
    find_threshold_for_precision,
    redact_pii,
)
from moodtape.llm.pii_candidates import STRICT_KINDS, find_strict_spans
from moodtape.llm.pii_examples import generate_example_sentences
from tests.comparing import assert_same_rows, to_records
from tests.llm.corpus import documents, make_edge_case_rows

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def find_reference_spans(text):
    spans = []
    for kind, pattern in REFERENCE_PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = [int(digit) for digit in re.findall("[0-9]", match[0])][::-1]
            luhn_sum = sum(digits[::2]) + sum(
                2 * digit - 9 * (digit > 4) for digit in digits[1::2]
            )
            is_valid = {
                "email": True,
                "ip": kind == "ip" and max(map(int, match[0].split("."))) <= 255,
                "card": 12 <= len(digits) <= 19 and luhn_sum % 10 == 0,
                "phone": 9 <= len(digits) <= 15,
            }
            spans += [(kind, *match.span())] * is_valid[kind]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(spark):
    return SpanModel.train(generate_example_sentences(spark))


@settings(database=None, deadline=None, max_examples=1500)
@given(
    st.lists(
        st.sampled_from(
            [*"a_@.+- (é🙂0", "a@b.c", ".1", "1.", "256", "0255", "0000", "4242", "+4"]
        ),
        max_size=25,
    ).map("".join)
)
def test_strict_spans_match_reference_patterns(text):
    assert sorted(find_strict_spans(text)) == sorted(find_reference_spans(text))


def test_boosted_trees_learn_feature_interaction_with_calibrated_probabilities():
    rng = np.random.default_rng(0)
    features = rng.random((12_000, 4))
    true_probs = np.where((features[:, 0] > 0.3) ^ (features[:, 1] > 0.6), 0.9, 0.2)
    labels = rng.random(len(features)) < true_probs
    trees = BoostedTrees.fit(
        features[:6000], labels[:6000], n_trees=20, depth=3
    ).calibrated(features[6000:9000], labels[6000:9000])
    assert (
        np.abs(sigmoid(trees.margins(features[9000:])) - true_probs[9000:]).mean()
        < 0.06
    )


def test_threshold_increases_to_meet_target_precision():
    probs = np.array([0.4, 0.6, 0.7, 0.9])
    labels = np.array([True, False, True, True])
    assert [
        find_threshold_for_precision(probs, labels, target) for target in (0.6, 0.9)
    ] == [0.5, 0.7]
    assert find_threshold_for_precision(probs, ~labels, 0.9) == np.inf


def test_high_precision_and_recall_on_holdout_examples(spark, model):
    holdout = to_records(generate_example_sentences(spark, 1000, seed=1))
    spans = model.find(pa.array([row["text"] for row in holdout]))
    predicted = {
        (i, span.start, span.end) for i, row in enumerate(spans) for span in row
    }
    expected = {
        (i, span["start"], span["end"])
        for i, row in enumerate(holdout)
        for span in row["spans"]
    }
    assert len(predicted & expected) > 0.95 * max(len(predicted), len(expected))


def test_redacts_based_on_context_and_format(spark, model):
    redactions = {
        "🙂 Mail ann.lee@example.com from 192.0.2.17 today": "🙂 Mail [EMAIL] from [IP] today",
        "You may phone 2025550143 after six": "You may phone [TELEPHONE] after six",
        "The desk is on (202) 555-0143.": "The desk is on [TELEPHONE].",
        "It is ann [at] example [dot] org for now": "It is [MAILBOX] for now",
        "and +1 (202) 555-0143 4111111111111111 too": "and [TELEPHONE] [ACCOUNT] too",
        "Paid from DE89 3704 0044 0532 0130 00 yesterday": "Paid from [IBAN] yesterday",
        "SSN 219-09-9999, seen at 2001:db8::8a2e:370:7334": "SSN [SSN], seen at [HOST]",
        "export password=9f2c41d07be35a86c1 now": "export password=[SECRET] now",
    }
    non_pii_texts = [
        "Your order 2025550143 has shipped",
        "On 2024-03-17 at 12:30:45 we sold 1 250 000 units under version 4.0.",
        "Fixed in commit 9f2c41d07be35a86c19f2c41d07be35a86c1aa04, see the notes at example.com",
    ]
    cases = list(enumerate([*redactions.items(), *zip(non_pii_texts, non_pii_texts)]))
    redacted_df = redact_pii(
        documents(spark, [(doc_id, text) for doc_id, (text, _) in cases]), model
    )
    assert_same_rows(
        redacted_df.select("doc_id", "text", "n_chars"),
        [(n, text, len(text)) for n, (_, text) in cases],
    )


def test_edge_cases_are_unchanged_and_long_texts_are_fully_scanned(spark, model):
    docs_df = documents(spark, make_edge_case_rows(), clashing=True)
    assert_same_rows(redact_pii(docs_df, model), docs_df)
    assert_same_rows(
        detect_pii(docs_df, model), [(row[0], []) for row in make_edge_case_rows()]
    )
    assert detect_pii(documents(spark, []), model).count() == 0

    start_time = time.process_time()
    for filler in ("a", "7", "a.", "a-", "+1", "@", "AB12", "key="):
        assert model.find(pa.array([filler * 50_000 + " a@b.co"]))[0][-1][0] == "email"
    assert time.process_time() - start_time < 10


def test_query_reports_all_strict_spans_and_ignores_plain_prose(spark, small_data):
    texts = dict(
        queries.read_table(spark, small_data, "documents")
        .select("doc_id", "text")
        .collect()
    )
    rows = to_records(queries.personal_data(spark, small_data))
    assert len(rows) == len(texts)
    for row in rows:
        strict_spans = find_reference_spans(texts[row["doc_id"]])
        serialized_spans = [
            f"{kind}:{start}:{end}" for kind, start, end in strict_spans
        ]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert [row[f"n_{kind}"] for kind in STRICT_KINDS] == [
            [span[0] for span in strict_spans].count(kind) for kind in STRICT_KINDS
        ]
        assert set(serialized_spans) <= set(row["spans"].split(","))
        assert not row["spans"] or re.search("[0-9]{2}|@", texts[row["doc_id"]])
