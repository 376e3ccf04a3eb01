"""Tests for hourly aggregation, forward returns and backtesting against manually verified results."""

import math
import statistics
from random import Random

import pytest

from moodtape import schemas
from moodtape.models.classifiers import LexiconClassifier
from moodtape.operators import backtest, hourly, rolling, studies
from tests.comparing import assert_same_rows
from tests.rows import (
    time_at,
    collect_column,
    make_hit,
    make_hourly_snapshots_df,
    make_df,
)

SCORED_POST_SCHEMA = "coin string, post_id string, created_at timestamp, sentiment_score int, confidence double"


def test_unscored_posts_count_as_mentions_and_empty_hours_are_zero_filled(spark):
    posts = [
        ("vel", "a", time_at(0, 5), 1, 0.8),
        ("vel", "b", time_at(0, 45), -1, 0.6),
        ("vel", "c", time_at(0, 50), None, None),
        ("vel", "d", time_at(1, 10), None, None),
        ("vel", "e", time_at(7), 1, 0.9),
        ("vel", "f", None, 1, 0.9),
    ]
    sentiment_df = hourly.hourly_sentiment(make_df(spark, SCORED_POST_SCHEMA, posts))
    assert_same_rows(
        sentiment_df,
        [
            ("vel", time_at(0), 0.0, 3, 0.7),
            ("vel", time_at(1), None, 1, None),
            ("vel", time_at(7), 1.0, 1, 0.9),
        ],
    )
    joined_df = hourly.market_sentiment(
        make_hourly_snapshots_df(spark, close=[1, 2, 3]).select("coin", "hour"),
        sentiment_df,
    )
    assert_same_rows(
        joined_df,
        [
            ("vel", time_at(0), 0.0, 3, 0.7),
            ("vel", time_at(1), 0.0, 1, 0.0),
            ("vel", time_at(2), 0.0, 0, 0.0),
        ],
    )


@pytest.mark.parametrize(
    ("closes", "horizon", "expected"),
    [
        ([100, 105, 103, 110], 1, [0.05, -2 / 105, 7 / 103, None]),
        ([100, 105, 103, 110], 2, [0.03, 5 / 105, None, None]),
        ([100, 0, 50, None, 60, math.nan], 1, [-1.0, None, None, None, None, None]),
    ],
)
def test_with_forward_return(spark, closes, horizon, expected):
    hourly_df = make_hourly_snapshots_df(spark, close=closes).union(
        make_hourly_snapshots_df(spark, "other", close=[1] * 9)
    )
    returns_df = backtest.forward_return(hourly_df, horizon).filter("coin = 'vel'")
    assert collect_column(returns_df, "forward_return", "hour") == pytest.approx(
        expected
    )


def test_rejects_horizon_below_one(spark):
    with pytest.raises(ValueError, match="horizon"):
        backtest.with_forward_returns(
            make_hourly_snapshots_df(spark, close=[1]), [1, 0]
        )


def test_ranks_perfect_inverse_and_constant_sources(spark):
    closes = [100, 105, 103, 110, 108]
    hourly_df = make_hourly_snapshots_df(
        spark, close=closes, average_sentiment=[0] * 5, mentions=[1, 1, 1, 1, 0]
    )
    persona_scores_df = make_df(
        spark,
        "coin string, hour timestamp, bull_avg_score double, bear_avg_score double",
        [
            ("vel", time_at(hour), score, -score)
            for hour, score in enumerate([1, -1, 1, -1])
        ]
        + [("unpriced", time_at(), 1, 1)],
    )
    results_df = backtest.backtest_sources(
        hourly_df.union(make_hourly_snapshots_df(spark, "silent", close=[1])),
        persona_scores_df,
        personas=["bull", "bear", "absent"],
    )
    correlation = statistics.correlation(
        [1, -1, 1, -1],
        [next_close / close - 1 for close, next_close in zip(closes, closes[1:])],
    )
    expected = [
        ("vel", "bull", correlation, 1.0, 4, 1),
        ("vel", "bear", -correlation, 0.0, 4, 2),
        ("vel", "absent", None, None, 0, 3),
        ("vel", backtest.BASELINE_SOURCE, None, None, 4, 4),
        ("silent", backtest.BASELINE_SOURCE, None, None, 0, 1),
    ]
    assert_same_rows(backtest.rank_sources(results_df), expected)


def test_returns_are_computed_before_mention_filter_and_zero_return_is_bearish_hit(
    spark,
):
    hourly_df = make_hourly_snapshots_df(
        spark,
        close=[100, 110, 90, 90],
        average_sentiment=[1, 1, -1, 1],
        mentions=[1, 0, 1, 1],
    )
    assert_same_rows(
        backtest.backtest_sources(hourly_df).drop("source"), [("vel", 1.0, 1.0, 2)]
    )
    assert collect_column(
        backtest.backtest_sources(hourly_df, min_mentions=0), "hit_rate"
    ) == [2 / 3]


def test_metrics_are_null_for_single_sample(spark):
    hourly_df = make_hourly_snapshots_df(
        spark, close=[100, 110], average_sentiment=[1, 1], mentions=[1, 1]
    )
    assert_same_rows(
        backtest.backtest_sources(hourly_df).drop("source"), [("vel", None, None, 1)]
    )


def test_slang_classifier_outranks_general_classifier(spark):
    # Synthetic posts, one per hour. Edge cases: no words, no matching price bar and a null timestamp.
    titles = [(0, "wagmi"), (1, "rekt"), (2, "🚀"), (3, "wagmi"), (9, "rekt")]
    rows = [
        make_hit(hour, f"p{hour}", title, created_at=time_at(hour))
        for hour, title in titles
    ]
    posts_df = make_df(
        spark,
        schemas.SEARCH_HITS,
        [*rows, make_hit(10, "undated", "rekt", created_at=None)],
    )
    bars_df = make_hourly_snapshots_df(spark, close=[100, 150, 75, 75, 112.5]).union(
        make_hourly_snapshots_df(spark, "silent", close=[1, 2])
    )
    classifiers = {
        "general": LexiconClassifier({"good": 1}),
        "slang": LexiconClassifier({"wagmi": 1, "rekt": -1}),
    }
    expected = [
        ("vel", "slang", 1.0, 1.0, 4, 1),
        ("vel", "general", None, None, 4, 2),
        ("silent", "general", None, None, 0, 1),
        ("silent", "slang", None, None, 0, 2),
    ]
    assert_same_rows(
        studies.compare_classifiers(bars_df, posts_df, classifiers), expected
    )


@pytest.mark.parametrize("window", [1, 4])
def test_rolling_backtest_matches_per_row_recomputation(spark, window):
    rng = Random(window)
    hours = sorted(rng.sample(range(9000), 150))
    closes = [rng.choice([1, 1, 2, 3, 1e9]) for _ in hours]
    scores = [rng.choice([0.1, 0.1, 0.1, -0.7, 0.0, None]) for _ in hours]

    def compute_expected_metrics(end):
        pairs = [
            (scores[i], closes[i + 1] / closes[i] - 1)
            for i in range(max(end - window, 0), end)
        ]
        xs, ys = (
            [pair[axis] for pair in pairs if pair[0] is not None] for axis in (0, 1)
        )
        hits = [(x > 0) == (y > 0) for x, y in zip(xs, ys) if x]
        correlation = (
            statistics.correlation(xs, ys)
            if len(set(xs)) > 1 and len(set(ys)) > 1
            else None
        )
        return (
            correlation,
            statistics.fmean(hits) if hits and len(xs) > 1 else None,
            len(xs),
        )

    rows = [
        {
            "coin": "vel",
            "hour": time_at(hour),
            "close": close,
            "average_sentiment": score,
            "mentions": 1,
        }
        for hour, close, score in zip(hours, closes, scores)
    ]
    metrics_df = rolling.rolling_predictiveness(
        make_df(spark, schemas.SNAPSHOT_ROWS, rows), window
    )
    assert_same_rows(
        metrics_df,
        [
            ("vel", time_at(hour), *compute_expected_metrics(i))
            for i, hour in enumerate(hours)
        ],
    )


def test_smoothed_sentiment_decays_across_blocks_and_multi_year_gaps(spark):
    rng = Random(4)
    active_rows = [
        (hour, rng.randrange(1, 9), rng.uniform(-1, 1)) for hour in range(0, 6000, 25)
    ]
    inactive_rows = [(-5, 0, 0.0), (13, 4, None), (60_000, 0, 0.0), (90_000, None, 0.5)]

    def compute_expected_smoothing(current_hour):
        past_rows = [row for row in active_rows if row[0] <= current_hour]
        if not past_rows:
            return 0.0, None
        weights = [
            mentions * 0.5 ** ((past_rows[-1][0] - hour) / 12)
            for hour, mentions, _ in past_rows
        ]
        return sum(weights) * 0.5 ** (
            (current_hour - past_rows[-1][0]) / 12
        ), statistics.fmean([row[2] for row in past_rows], weights)

    rows = [
        ("vel", time_at(hour), mentions, score)
        for hour, mentions, score in active_rows + inactive_rows
    ]
    history_df = make_df(
        spark,
        "coin string, hour timestamp, mentions long, average_sentiment double",
        rows,
    )
    assert_same_rows(
        rolling.smoothed_sentiment(history_df),
        [
            ("vel", time_at(row[0]), *compute_expected_smoothing(row[0]))
            for row in active_rows + inactive_rows
        ],
    )
