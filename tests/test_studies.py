"""Compare historical analyses with Python reference code on synthetic data with ties, gaps, nulls and constant series."""

import math
import statistics
from collections import defaultdict
from datetime import timedelta
from fractions import Fraction
from itertools import pairwise, product
from random import Random

import numpy as np
import pytest

from moodtape.operators.trading import sentiment_trading_equity
from moodtape.plans.catalog import discover_queries
from moodtape.plans.views import Views
from tests.comparing import assert_same_rows
from tests.odd_tables import write_tables
from tests.rows import time_at


def make_synthetic_snapshots():
    rng, rows = Random(21), []
    hours_by_coin = {
        "long": 260,
        "flat": 40,
        "silent": 30,
        "lone": 1,
        **{f"c{i}": 24 for i in range(9)},
    }
    for coin, hour in (
        (coin, hour)
        for coin, num_hours in hours_by_coin.items()
        for hour in range(num_hours)
    ):
        if hour and rng.random() < 0.1:
            continue
        for delay in rng.sample([0.5, 1, 2, 30], rng.randint(1, 3)):
            close = rng.choices(
                [rng.randint(8, 12), rng.uniform(8, 12), 0, None, math.nan],
                [40, 40, 1, 1, 1],
            )[0]
            mentions = rng.choices([0, 1, 3, 10, 40, None], [50, 80, 50, 12, 6, 1])[0]
            snapshot = {
                "coin": coin,
                "hour": time_at(hour),
                "snapshot_ts": time_at(hour + delay),
                "close": 5 if coin == "flat" else close,
            }
            sentiment = rng.choice([-1, -0.5, -0.15, 0, 0.125, 0.25, 1, None])
            rows.append(
                snapshot
                | {
                    "average_sentiment": sentiment,
                    "mentions": 0 if coin == "silent" else mentions,
                }
            )
    return rows + rows[::7]


SNAPSHOTS = make_synthetic_snapshots()


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("history"), {"snapshot_rows": SNAPSHOTS}
    )


@pytest.fixture
def result_of(spark, folder):
    return lambda name: discover_queries()[name](spark, folder)


@pytest.fixture(scope="module")
def versions():
    snapshots_by_key = defaultdict(dict)
    for row in sorted(SNAPSHOTS, key=lambda row: (row["hour"], row["snapshot_ts"])):
        snapshots_by_key[row["coin"], row["hour"]][row["snapshot_ts"]] = row | {
            "close": None if row["close"] is math.nan else row["close"]
        }
    return {key: list(by_time.values()) for key, by_time in snapshots_by_key.items()}


@pytest.fixture(scope="module")
def history(versions):
    by_coin = defaultdict(list)
    for (coin, _), snapshots in versions.items():
        by_coin[coin].append(snapshots[-1])
    return by_coin


def move(rows, start, horizon=1):
    if (
        0 <= start < len(rows) - horizon
        and rows[start]["close"]
        and rows[start + horizon]["close"] is not None
    ):
        return rows[start + horizon]["close"] / rows[start]["close"] - 1
    return None


def get_sentiment(row, min_mentions=1):
    return (
        row["average_sentiment"]
        if row and (row["mentions"] or 0) >= min_mentions
        else None
    )


def drop_null_samples(samples):
    return [sample for sample in samples if None not in sample]


def mean(values):
    return statistics.fmean(values) if values else None


def correlation_or_none(pairs):
    columns = list(zip(*pairs))
    return (
        statistics.correlation(*columns)
        if pairs and all(len(set(column)) > 1 for column in columns)
        else None
    )


def compute_expected_metrics(samples):
    pairs = drop_null_samples(samples)
    hits = [
        (score > 0) == (forward_return > 0) for score, forward_return in pairs if score
    ]
    return (
        correlation_or_none(pairs),
        mean(hits) if len(pairs) > 1 else None,
        len(pairs),
    )


def bursts(rows, place, window=24, threshold=2):
    """Return whether the row is a mention burst, using exact arithmetic, or None if its z-score is undefined."""
    counts = [row["mentions"] for row in rows[max(place + 1 - window, 0) : place + 1]]
    if len(counts) < window or None in counts or len(set(counts)) == 1:
        return None
    deviation = counts[-1] - Fraction(sum(counts), window)
    return deviation > 0 and deviation**2 >= threshold**2 * statistics.variance(
        map(Fraction, counts)
    )


def test_horizon_sweep(result_of, history):
    expected = [
        (
            coin,
            horizon,
            min_mentions,
            *compute_expected_metrics(
                (get_sentiment(row, min_mentions), move(rows, i, horizon))
                for i, row in enumerate(rows)
            ),
        )
        for (coin, rows), horizon, min_mentions in product(
            history.items(), (1, 2, 3, 6, 12, 24), (0, 1, 3, 10)
        )
    ]
    assert_same_rows(result_of("horizon_sweep"), expected)


def test_lead_lag_correlation(result_of, history):
    expected = [
        (
            coin,
            shift,
            *compute_expected_metrics(
                (get_sentiment(row), move(rows, i + shift))
                for i, row in enumerate(rows)
            )[::2],
        )
        for (coin, rows), shift in product(history.items(), range(-12, 13))
    ]
    assert_same_rows(result_of("lead_lag_correlation"), expected)


def test_point_in_time_backtest(result_of, history, versions):
    def get_first_complete_snapshot(row):
        hour_end = row["hour"] + timedelta(hours=1)
        return next(
            (
                snapshot
                for snapshot in versions[row["coin"], row["hour"]]
                if snapshot["snapshot_ts"] >= hour_end
            ),
            None,
        )

    expected = [
        (
            coin,
            basis,
            *compute_expected_metrics(
                (get_sentiment(select_version(row)), move(rows, i))
                for i, row in enumerate(rows)
            ),
        )
        for (coin, rows), (basis, select_version) in product(
            history.items(), [("first", get_first_complete_snapshot), ("latest", dict)]
        )
    ]
    assert_same_rows(result_of("point_in_time_backtest"), expected)


def test_cross_coin_rank_correlation(result_of, history):
    by_hour = defaultdict(list)
    for rows in history.values():
        for i, row in enumerate(rows):
            has_next_hour = row is not rows[-1] and rows[i + 1]["hour"] == row[
                "hour"
            ] + timedelta(hours=1)
            by_hour[row["hour"]] += drop_null_samples(
                [(get_sentiment(row), move(rows, i))] * has_next_hour
            )

    def spearman(pairs):
        ranks = (
            [
                sum((other < value) + (other <= value) for other in column)
                for value in column
            ]
            for column in zip(*pairs)
        )
        return correlation_or_none(list(zip(*ranks))) if len(pairs) >= 3 else None

    expected = [(hour, len(pairs), spearman(pairs)) for hour, pairs in by_hour.items()]
    assert_same_rows(result_of("cross_coin_rank_correlation"), expected)


def test_sentiment_spillover(result_of, history):
    leaders = sorted(
        history,
        key=lambda coin: (-sum(row["mentions"] or 0 for row in history[coin]), coin),
    )[:10]
    leader_sentiment = {
        (coin, row["hour"]): get_sentiment(row)
        for coin in leaders
        for row in history[coin]
    }
    pairs = [
        (
            leader,
            coin,
            *compute_expected_metrics(
                (leader_sentiment.get((leader, row["hour"])), move(rows, i))
                for i, row in enumerate(rows)
            ),
        )
        for leader, (coin, rows) in product(leaders, history.items())
        if coin != leader
    ]
    assert_same_rows(
        result_of("sentiment_spillover"), [pair for pair in pairs if pair[-1]]
    )


def test_signal_outcomes(result_of, history):
    def make_divergence_predicate(direction):
        def is_divergent(rows, place):
            return (
                direction * (rows[place]["average_sentiment"] or 0) >= 0.15
                and direction * (move(rows, place - 6, 6) or 0) <= -0.005
            )

        return is_divergent

    signals = {
        "all_hours": lambda *_: True,
        "burst": bursts,
        "bullish_divergence": make_divergence_predicate(1),
        "bearish_divergence": make_divergence_predicate(-1),
    }
    expected = []
    for (signal, predicate), horizon in product(signals.items(), (1, 6, 24)):
        returns = [
            move(rows, i, horizon)
            for rows in history.values()
            for i in range(len(rows))
            if predicate(rows, i)
        ]
        returns = [r for r in returns if r is not None]
        expected.append(
            (
                signal,
                horizon,
                len(returns),
                mean(returns),
                mean(list(map(abs, returns))),
                mean([r > 0 for r in returns]),
            )
        )
    assert all(row[2] for row in expected)
    assert_same_rows(result_of("signal_outcomes"), expected)


def test_burst_threshold_sweep(result_of, history):
    expected = []
    for (coin, rows), window, threshold in product(
        history.items(), (12, 24, 72), (2, 3, 4)
    ):
        flags = [bursts(rows, i, window, threshold) for i in range(len(rows))]
        returns = [move(rows, i) for i, flag in enumerate(flags) if flag]
        abs_returns = [abs(r) for r in returns if r is not None]
        expected.append(
            (
                coin,
                window,
                threshold,
                len(flags) - flags.count(None),
                len(returns),
                mean(abs_returns),
            )
        )
    assert_same_rows(result_of("burst_threshold_sweep"), expected)


def test_sentiment_added_value(result_of, history):
    def fit_ols(samples):
        if len(samples) < 10 or any(len(set(column)) == 1 for column in zip(*samples)):
            return None, None, None
        target, *predictors = np.array(samples, float).T
        design = np.column_stack([np.ones(len(target)), *predictors])
        (coefficients, rss_full), (_, rss_reduced) = (
            np.linalg.lstsq(columns, target)[:2] for columns in (design, design[:, :2])
        )
        return *coefficients[1:].tolist(), float(
            (rss_reduced - rss_full)[0] / np.square(target - target.mean()).sum()
        )

    samples = {
        coin: drop_null_samples(
            (move(rows, i), move(rows, i - 1), get_sentiment(row))
            for i, row in enumerate(rows)
        )
        for coin, rows in history.items()
    }
    assert_same_rows(
        result_of("sentiment_added_value"),
        [(coin, len(rows), *fit_ols(rows)) for coin, rows in samples.items()],
    )


def test_history_gaps(result_of, history):
    intervals = [
        (
            coin,
            before["hour"],
            after["hour"],
            (after["hour"] - before["hour"]) // timedelta(hours=1) - 1,
            move(rows, i),
        )
        for coin, rows in history.items()
        for i, (before, after) in enumerate(pairwise(rows))
    ]
    assert_same_rows(
        result_of("history_gaps"), [interval for interval in intervals if interval[3]]
    )


def test_snapshot_revisions(result_of, versions):
    columns = ("close", "average_sentiment", "mentions")
    expected = [
        (
            *key,
            new["snapshot_ts"],
            old["snapshot_ts"],
            *(row[column] for column in columns for row in (old, new)),
        )
        for key, snapshots in versions.items()
        for old, new in pairwise(snapshots)
        if any(old[column] != new[column] for column in columns)
    ]
    assert_same_rows(result_of("snapshot_revisions"), expected)


@pytest.mark.parametrize("stretch", [timedelta(hours=7), timedelta(days=256)])
def test_trading_equity_compounds_across_time_buckets(spark, folder, history, stretch):
    expected = []
    for coin, rows in history.items():
        rows, equity, peak, prev_exposure = (
            [row for row in rows if row["close"]],
            1.0,
            1.0,
            0,
        )
        for i, row in enumerate(rows):
            exposure = int(np.sign(get_sentiment(row) or 0))
            equity *= max(0, 1 + prev_exposure * (move(rows, i - 1) or 0)) * (
                1 - 0.001 * abs(exposure - prev_exposure)
            )
            peak, prev_exposure = max(peak, equity), exposure
            expected.append(
                (
                    coin,
                    row["hour"],
                    exposure,
                    equity,
                    peak,
                    row["close"] / rows[0]["close"],
                )
            )
    assert_same_rows(
        sentiment_trading_equity(Views(spark, folder).history, stretch=stretch),
        expected,
    )
