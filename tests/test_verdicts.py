"""Tests for resolving the judge's reply log into verdicts, using synthetic replies."""

from moodtape import schemas
from moodtape.operators import verdicts
from tests.comparing import assert_same_rows
from tests.rows import time_at, make_hit, make_reply, make_df

REPLY_LOG = [
    make_reply(1, "a", "bull", "neutral", time_at(0)),
    make_reply(2, "a", "bull", "positive", time_at(0)),
    make_reply(2, "a", "bull", "positive", time_at(0)),
    make_reply(3, "a", "bull", None, time_at(1)),
    make_reply(4, "a", "bear", "negative", time_at(1)),
    make_reply(5, "b", "bull", "Positive", time_at(2)),
    make_reply(6, "c", "retired", "positive", time_at(0)),
]
PERSONA_PROMPTS = {"bull": "be a bull", "bear": "be a bear"}


def test_later_failure_does_not_overwrite_verdict(spark):
    verdicts_df = verdicts.persona_verdicts(
        make_df(spark, schemas.PERSONA_REPLIES, REPLY_LOG), PERSONA_PROMPTS
    ).drop("last_tried_at")
    expected = [
        ("a", "bull", 3, "positive", 1, "reason 2"),
        ("a", "bear", 1, "negative", -1, "reason 4"),
        ("b", "bull", 1, None, None, None),
    ]
    assert_same_rows(verdicts_df, expected)


def test_divergence_requires_verdicts_from_all_personas(spark):
    divergence_df = verdicts.persona_divergence(
        make_df(spark, schemas.PERSONA_REPLIES, REPLY_LOG), PERSONA_PROMPTS
    )
    assert_same_rows(divergence_df, [("a", 1, 0, 1, 0, 2), ("b", 0, 0, 0, 2, None)])


def test_retries_include_failed_and_unattempted_personas(spark):
    posts_df = make_df(
        spark,
        schemas.SEARCH_HITS,
        [make_hit(1, post_id, post_id.upper()) for post_id in "abc"],
    )
    requests_df = verdicts.retry_requests(
        make_df(spark, schemas.PERSONA_REPLIES, REPLY_LOG), PERSONA_PROMPTS, posts_df
    )
    assert_same_rows(
        requests_df,
        [
            ("b", "bull", 1, time_at(2), "be a bull", "B "),
            ("b", "bear", 0, None, "be a bear", "B "),
        ],
    )


def test_failure_rate_of_50_percent_is_flagged_as_outage(spark):
    expected = [
        (time_at(0), 3, 0, 0, 0.0, 0, False),
        (time_at(1), 2, 1, 0, 0.5, 1, True),
        (time_at(2), 1, 0, 1, 1.0, 1, True),
    ]
    assert_same_rows(
        verdicts.persona_outages(make_df(spark, schemas.PERSONA_REPLIES, REPLY_LOG)),
        expected,
    )


def test_agreement_lists_all_pairs_and_kappa_is_null_for_constant_labels(spark):
    replies_df = make_df(
        spark,
        schemas.PERSONA_REPLIES,
        [make_reply(1, "a", "x", "neutral"), make_reply(2, "a", "y", "neutral")],
    )
    expected = [
        ("x", "y", 1, 1.0, 0.0, None),
        ("x", "z", 0, None, None, None),
        ("y", "z", 0, None, None, None),
    ]
    assert_same_rows(verdicts.persona_agreement(replies_df, ["z", "y", "x"]), expected)
    assert_same_rows(
        verdicts.persona_agreement(replies_df.limit(0), ["y", "x"]),
        [("x", "y", 0, None, None, None)],
    )
