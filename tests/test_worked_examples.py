"""Tests for the catalog queries on small synthetic inputs with hand-computed expected results."""

import statistics
from datetime import date
from itertools import count

import pytest

from moodtape.defaults import PERSONA_KEYS
from moodtape.plans.catalog import discover_queries
from tests.comparing import assert_same_rows
from tests.odd_tables import write_tables
from tests.rows import (
    time_at,
    make_candle,
    coin,
    make_feed_line,
    make_hit,
    make_reply,
    make_response,
)

DEFAULT_TABLES = {
    "coins": [coin("vel", ["vel", "$vel", "unused"]), coin("tor", [])],
    "lexicon": [{"word": "moon", "weight": 1}, {"word": "dump", "weight": -1}],
    "personas": [
        {
            "persona": persona,
            "prompt": "",
            "bullish_words": [],
            "bearish_words": [],
            "refusal_word": "no",
        }
        for persona in PERSONA_KEYS
    ],
}
# The forward returns are 0.1, -0.1, 0 and null.
FOUR_BAR_RESPONSES = [
    make_response(
        1,
        [
            make_candle(time_at(hour), close)
            for hour, close in enumerate([100, 110, 99, 99])
        ],
    )
]


@pytest.fixture
def result_of(spark, tmp_path):
    return lambda name, **tables: discover_queries()[name](
        spark, write_tables(tmp_path, DEFAULT_TABLES | tables)
    )


@pytest.fixture
def post():
    hit_ids = count(100)
    return lambda hour, title="a post", **fields: make_hit(
        (n := next(hit_ids)), f"p{n}", title, created_at=time_at(hour, 5), **fields
    )


def test_weighted_sentiment_backtest(result_of, post):
    hits = [
        post(0, "moon moon", num_comments=-4),
        post(0, "dump", num_comments=2),
        post(0, "🚀", num_comments=50),
    ]
    hits += [
        post(1, "dump"),
        post(2, "moon"),
        post(3, "moon"),
        make_hit(1, "undated", "moon", created_at=None),
    ]
    responses = [
        *FOUR_BAR_RESPONSES,
        make_response(2, [make_candle(time_at())], pair="TORUSD"),
    ]
    expected_by_weighting = {
        "equal": (0, 1 / 2),
        "confidence": (round(1 / 17, 9), 2 / 3),
        "comments": (-1 / 2, 1 / 3),
    }
    expected = [
        ("tor", weighting, None, None, 0) for weighting in expected_by_weighting
    ] + [
        (
            "vel",
            weighting,
            statistics.correlation([first_hour_score, -1, 1], [0.1, -0.1, 0]),
            hit_rate,
            3,
        )
        for weighting, (first_hour_score, hit_rate) in expected_by_weighting.items()
    ]
    assert_same_rows(
        result_of(
            "weighted_sentiment_backtest", search_hits=hits, candle_responses=responses
        ),
        expected,
    )


def test_subreddit_predictiveness(result_of, post):
    hits = [
        post(0, "moon"),
        post(0, "🚀"),
        post(1, "🚀", subreddit="PORCH"),
        post(2, "dump"),
        post(3, "moon"),
    ]
    hits += [post(1, "dump", subreddit="Lounge"), post(1, "moon", coin="tor")]
    expected = [
        ("vel", "porch", 0.5, 1.0, 3),
        ("vel", "lounge", None, None, 1),
        ("tor", "porch", None, None, 0),
    ]
    assert_same_rows(
        result_of(
            "subreddit_predictiveness",
            search_hits=hits,
            candle_responses=FOUR_BAR_RESPONSES,
        ),
        expected,
    )


def test_trending_coins(result_of, post):
    # Midnight in New York is 17 hours after the tests' base timestamp (noon UTC).
    hits = [post(16, coin="a") for _ in range(3)] + [
        post(17, coin=name) for name in "abcdefghijkll"
    ]
    hits += [
        post(41, coin="l"),
        post(17 + 72, coin="l"),
        make_hit(1, "undated", created_at=None),
        hits[0],
    ]
    expected = [
        (date(2025, 12, 1), 1, "a", 3, 0, 1.0),
        (date(2025, 12, 2), 1, "l", 2, 0, 2 / 13),
    ]
    expected += [
        (date(2025, 12, 2), rank, name, 1, 0, 1 / 13)
        for rank, name in enumerate("bcdefghij", 2)
    ]
    expected += [
        (date(2025, 12, 3), 1, "l", 1, 2, 1.0),
        (date(2025, 12, 5), 1, "l", 1, 0, 1.0),
    ]
    assert_same_rows(result_of("trending_coins", search_hits=hits), expected)


def test_burst_top_posts(result_of, post):
    in_burst = {"created_at": time_at(23, 30)}
    hits = [
        make_hit(1, "b", "🚀", num_comments=5, **in_burst),
        make_hit(2, "a", "dump", num_comments=5, **in_burst),
    ] * 2
    hits += [
        make_hit(3, "0", "no count", **in_burst),
        make_hit(4, "c", "old", num_comments=99, fetched_at=time_at(24), **in_burst),
    ]
    hits += [
        make_hit(5, "c", "moon", num_comments=0, **in_burst),
        post(3, num_comments=1000),
    ]
    responses = [make_response(1, [make_candle(time_at(hour)) for hour in range(25)])]
    top_posts = [("a", "dump", 5, -1), ("b", "🚀", 5, None), ("c", "moon", 0, 1)]
    expected = [
        ("vel", time_at(23), rank, 4, *row) for rank, row in enumerate(top_posts, 1)
    ]
    assert_same_rows(
        result_of("burst_top_posts", search_hits=hits, candle_responses=responses),
        expected,
    )


def test_daily_market_sentiment(result_of, post):
    # 2 November has 25 hours in New York (DST ends) and begins 704 hours before the tests' base timestamp.
    candles = [make_candle(time_at(hour - 704), 200 + hour) for hour in range(26)]
    candles[0][1], candles[3][2], candles[4][3] = "7", "500", "0"
    hits = [post(-704, "moon"), post(-704, "🚀"), post(-680, "dump"), post(0, "moon")]
    expected = [
        ("vel", date(2025, 11, 2), 25, 7.0, 500.0, 0.0, 224.0, 250.0, 3, 0.333333333),
        ("vel", date(2025, 11, 3), 1, 100.0, 110.0, 90.0, 225.0, 10.0, 0, 0.0),
    ]
    assert_same_rows(
        result_of(
            "daily_market_sentiment",
            search_hits=hits,
            candle_responses=[make_response(1, candles)],
        ),
        expected,
    )


def test_resample_candles(result_of):
    def make_15m_response(response_id, closes, **fields):
        candles = [
            make_candle(time_at(minutes=minute), close, 15) for minute, close in closes
        ]
        for candle in candles:
            candle[1] = candle[4]
        return make_response(
            response_id, candles, bar_interval="15m", pair="ANY", **fields
        )

    responses = [
        make_15m_response(1, [(0, 1), (45, 2), (60, 3)]),
        make_15m_response(2, [(45, 4), (45, 5)]),
        make_response(4, [make_candle(time_at(), 6)], pair="ANY"),
    ]
    responses += [
        make_15m_response(3, [(0, 7), (15, 8)], fetched_at=time_at(1)),
        make_response(5, [make_candle(time_at(9))], pair="ANY"),
    ]
    expected = [
        ("ANY", time_at(0), 3, 1.0, 110.0, 90.0, 5.0, 30.0, 15, 6.0),
        ("ANY", time_at(1), 1, 3.0, 110.0, 90.0, 3.0, 10.0, 5, None),
    ]
    assert_same_rows(
        result_of("resample_candles", candle_responses=responses), expected
    )


def test_search_term_yield(result_of):
    hits = [
        make_hit(1, "both"),
        make_hit(2, "both", search_term="$vel"),
        make_hit(3, "own"),
        make_hit(3, "own"),
        make_hit(4, "own", fetched_at=time_at(1)),
    ]
    hits += [
        make_hit(5, "moved", fetched_at=time_at(1)),
        make_hit(6, "moved", search_term="VEL"),
    ]
    counts = [
        ("vel", True, 3, 1, 2),
        ("$vel", True, 1, 0, 0),
        ("unused", True, 0, 0, 0),
        ("VEL", False, 1, 0, 1),
    ]
    assert_same_rows(
        result_of("search_term_yield", search_hits=hits),
        [("vel", "Porch", *row) for row in counts],
    )


def test_classifier_confusion_matrix(result_of):
    hits = [
        make_hit(1, "a", "moon"),
        make_hit(2, "a", "dump", coin="tor"),
        make_hit(3, "b", "moon moon"),
        make_hit(4, "c", "🚀"),
        make_hit(5, "d", "so"),
    ]
    true_labels = [
        ("a", "POSITIVE"),
        ("a", "positive"),
        ("b", "positive"),
        ("c", "positive"),
        ("d", "neutral "),
        ("d", None),
        ("x", "negative"),
    ]
    label_rows = [(label_id, *label) for label_id, label in enumerate(true_labels)]
    expected = [
        ("positive", "positive", 3, 0.75, 25 / 36),
        ("positive", "failed", 1, 0.25, None),
        ("unknown", "neutral", 2, 1.0, 0.5),
    ]
    assert_same_rows(
        result_of("classifier_confusion", search_hits=hits, post_labels=label_rows),
        expected,
    )


def test_unlisted_cashtags(result_of):
    titles = (
        ["$ABC and $abc, not $VEL"] * 397
        + ["x$border."] * 2
        + ["$rare", "$a $toolongx $abc1"]
    )
    lines = [
        make_feed_line(line_id, f"p{line_id}", title)
        for line_id, title in enumerate(titles)
    ]
    lines.append(make_feed_line(999, "p0", "$rare before the edit", time_at(-1)))
    assert_same_rows(
        result_of("approx_unlisted_cashtags", feed_lines=lines),
        [("abc", 397), ("border", 2)],
    )


def test_snapshot_file_audit(result_of):
    cases = {
        "other/vel/a.csv": ("", "foreign", 0, 0, None, None),
        "sentiment/a.csv": (f"hour\n{time_at()}", "foreign", 0, 0, None, None),
        "sentiment/vel/b.csv": ("", "empty", 0, 0, None, None),
        "sentiment/vel/c.csv": (
            f"Hour\n{time_at()}",
            "no_hour_column",
            0,
            0,
            None,
            None,
        ),
        "sentiment/vel/d.csv": (
            f"close,hour\n1,{time_at()}\n2\n3,soon\n",
            "damaged",
            1,
            2,
            time_at(),
            time_at(),
        ),
        "sentiment/vel/e.csv": ("hour\n\n", "no_rows", 0, 0, None, None),
        "sentiment/vel/f.csv": (
            f"close,hour\r\nn/a,{time_at(5)}\r\n\r\n,{time_at(1)}",
            "ok",
            2,
            0,
            time_at(1),
            time_at(5),
        ),
    }
    audit_df = result_of(
        "snapshot_file_audit",
        snapshot_files=[(key, case[0]) for key, case in cases.items()],
    )
    assert_same_rows(audit_df, [(key, *case[1:]) for key, case in cases.items()])


def test_market_personas(result_of):
    hits = [
        make_hit(1, "full", "moon"),
        make_hit(2, "part", "moon"),
        make_hit(3, "unasked", "dump"),
        make_hit(4, "no bar", created_at=time_at(9)),
    ]
    replies = [
        make_reply(reply_id, "full", persona, "positive")
        for reply_id, persona in enumerate(PERSONA_KEYS)
    ]
    replies += [
        make_reply(20, "full", "contrarian", "negative"),
        make_reply(21, "part", "contrarian", "neutral"),
    ]
    replies.append(make_reply(22, "no bar", "contrarian", "neutral"))
    result_df = result_of(
        "market_personas",
        search_hits=hits,
        persona_replies=replies,
        candle_responses=FOUR_BAR_RESPONSES,
    )
    columns = [
        "hour",
        "average_sentiment",
        "mentions",
        "forward_return",
        "doomer_bear_avg_score",
        "contrarian_avg_score",
    ]
    expected = [
        (time_at(hour), 0.0, 0, forward_return, None, None, None)
        for hour, forward_return in [(1, -0.1), (2, 0.0), (3, None)]
    ]
    assert_same_rows(
        result_df.select(*columns, "persona_divergence_avg"),
        [(time_at(0), 1 / 3, 3, 0.1, 1.0, -0.5, 2.0), *expected],
    )


def test_candle_refetch_plan(result_of, post):
    hits = [post(hour) for hour in (0, 2, 2, 500, 1000, 1001)] + [
        post(7, coin="unlisted")
    ]
    responses = [
        make_response(
            1,
            [
                make_candle(time_at(0)),
                make_candle(time_at(1)),
                make_candle(time_at(1001)),
            ],
            fetched_at=time_at(2, seconds=-0.001),
        )
    ]
    requests = [
        (time_at(1), time_at(500), 500, 3, 1, 3),
        (time_at(501), time_at(1000), 500, 2, 0, 1),
        (time_at(1001), time_at(1002), 2, 1, 1, 0),
    ]
    plan_df = result_of(
        "candle_refetch_plan", search_hits=hits, candle_responses=responses
    )
    assert_same_rows(plan_df, [("vel", "VELUSD", *request) for request in requests])


def test_equity_stays_at_zero_after_total_loss_on_short(result_of):
    close_sentiment_pairs = [
        (10.0, -0.2),
        (5.0, -1.0),
        (0.0, 1.0),
        (20.0, 1.0),
        (40.0, 0.0),
    ]
    rows = [
        {
            "coin": "vel",
            "hour": time_at(5000 * i),
            "snapshot_ts": time_at(),
            "close": close,
            "average_sentiment": sentiment,
            "mentions": 1,
        }
        for i, (close, sentiment) in enumerate(close_sentiment_pairs)
    ]
    expected = [
        (0, -1, 0.999, 1.0, 1.0),
        (1, -1, 1.4985, 1.4985, 0.5),
        (3, 1, 0.0, 1.4985, 2.0),
        (4, 0, 0.0, 1.4985, 4.0),
    ]
    equity_df = result_of("sentiment_trading_equity", snapshot_rows=rows)
    assert_same_rows(
        equity_df, [("vel", time_at(5000 * i), *row) for i, *row in expected]
    )
