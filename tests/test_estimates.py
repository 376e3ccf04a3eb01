"""Tests comparing sketch-based estimates and permutation test p-values with exact results."""

import statistics
from collections import defaultdict
from itertools import permutations, product
from random import Random

import numpy as np
import pytest

from moodtape import schemas
from moodtape.learning.significance import predictiveness_significance
from moodtape.operators.attention import estimate_distinct_posts, estimate_fetch_delays
from moodtape.operators.studies import return_quantiles
from tests.comparing import assert_same_rows, to_records
from tests.rows import time_at, make_hit, make_hourly_snapshots_df, make_df


def assert_percentiles(estimates, values, percentiles, tolerance):
    for percentile in percentiles:
        estimate = estimates[f"p{percentile:02d}"]
        assert estimate in values
        assert (
            sum(value < estimate for value in values) / len(values)
            <= percentile / 100 + tolerance
        )
        assert (
            sum(value <= estimate for value in values) / len(values)
            >= percentile / 100 - tolerance
        )


def test_estimates_distinct_posts_for_every_grouping_set(spark):
    rng = Random(6)
    hits = [
        make_hit(
            i,
            f"p{rng.randrange(30_000)}",
            coin=rng.choice(["vel", "tor"]),
            created_at=time_at(rng.choice([0, 12])),
        )
        for i in range(60_000)
    ] + [
        make_hit(0, "", coin="rare"),
        make_hit(0, "", coin="rare"),
        make_hit(1, "undated", coin="rare", created_at=None),
    ]
    post_ids_by_group = defaultdict(list)
    for row in filter(lambda row: row["created_at"], hits):
        for key in product([row["coin"], None], [row["created_at"].date(), None]):
            post_ids_by_group[key].append(row["post_id"])

    estimates = to_records(
        estimate_distinct_posts(make_df(spark, schemas.SEARCH_HITS, hits))
    )
    assert len(estimates) == len(post_ids_by_group)
    for row in estimates:
        post_ids = post_ids_by_group[row["coin"], row["day"]]
        assert (row["hits"], row["posts"]) == (
            len(post_ids),
            pytest.approx(len(set(post_ids)), rel=0.03),
        )


def test_fetch_delays_use_first_hit_per_post(spark):
    rng = Random(7)
    delays = [float(rng.randrange(-100, 100_000)) for _ in range(30_000)]
    hits = [
        make_hit(i, f"p{i}", fetched_at=time_at(seconds=delay))
        for i, delay in enumerate(delays)
    ]
    hits += [
        make_hit(-1, "p0", fetched_at=time_at(9000)),
        make_hit(-2, "x", created_at=None, fetched_at=time_at()),
        make_hit(-3, "x"),
    ]
    (row,) = to_records(
        estimate_fetch_delays(make_df(spark, schemas.SEARCH_HITS, hits))
    )
    assert (row["posts"], row["max_delay"]) == (len(delays), max(delays))
    assert_percentiles(row, delays, (50, 90, 99), 0.001)


def test_return_percentiles_by_mood(spark):
    rng = Random(8)
    mood_by_sample = {
        (0.9, 0): "silent",
        (0.9, None): "silent",
        (0.15, 1): "bullish",
        (-0.15, 2): "bearish",
        (0.1, 1): "mixed",
    }
    samples = rng.choices([*mood_by_sample, (None, 1)], k=3000)
    closes = [rng.choice([0] + [rng.uniform(90, 110)] * 50) for _ in samples]
    returns_by_mood = defaultdict(list)
    for sample, close, next_close in zip(samples, closes, closes[1:]):
        if close and sample in mood_by_sample:
            returns_by_mood[mood_by_sample[sample]].append(next_close / close - 1)

    sentiments, mentions = zip(*samples)
    estimates = to_records(
        return_quantiles(
            make_hourly_snapshots_df(
                spark, close=closes, average_sentiment=sentiments, mentions=mentions
            )
        )
    )
    assert {row["mood"]: row["hours"] for row in estimates} == {
        mood: len(values) for mood, values in returns_by_mood.items()
    }
    for row in estimates:
        assert_percentiles(
            row, returns_by_mood[row["mood"]], (1, 10, 50, 90, 99), 0.001
        )


def make_sentiment_returns_df(spark, coin, scores, returns):
    closes = np.cumprod([100, *(1 + np.array(returns))]).tolist()
    return make_hourly_snapshots_df(
        spark,
        coin,
        close=closes,
        average_sentiment=[*scores, 0],
        mentions=[1] * len(closes),
    )


def test_p_values_approximate_exact_permutation_test(spark):
    cases = {
        "pair": ([1, -1], [0.1, 0.2]),
        "ties": ([1, 1, 0, 0, -1, 0, 1], [0.02, 0.01, 0, 0, -0.01, 0.01, -0.02]),
        "outlier": ([0.2, -0.4, 1, 0.5, -1, 0.1], [0.01, -0.01, 0.02, 50, 0, 0.03]),
    }
    history_df = make_sentiment_returns_df(
        spark, "constant", [0.3] * 4, [0.1, 0.2, 0, 0.1]
    ).union(make_sentiment_returns_df(spark, "single", [1], [0.1]))
    for coin, case in cases.items():
        history_df = history_df.union(make_sentiment_returns_df(spark, coin, *case))
    result_df = predictiveness_significance(history_df)
    p_values = {row["coin"]: row["p_value"] for row in to_records(result_df)}

    assert (p_values["constant"], p_values["single"]) == (None, None)
    for coin, (scores, returns) in cases.items():
        observed = abs(statistics.correlation(scores, returns)) - 1e-9
        exact_p_value = statistics.fmean(
            abs(statistics.correlation(scores, permuted_returns)) >= observed
            for permuted_returns in permutations(returns)
        )
        assert p_values[coin] == pytest.approx(exact_p_value, abs=0.04)
    assert_same_rows(predictiveness_significance(history_df.repartition(5)), result_df)


def test_p_value_is_stable_across_block_sizes(spark):
    rng = np.random.default_rng(9)
    scores = rng.uniform(-1, 1, 6000)
    returns = rng.normal(0, 0.01, 6000)
    returns[17] = 3
    history_df = make_sentiment_returns_df(spark, "vel", scores.tolist(), returns)
    single_block_p_value, multi_block_p_value = (
        predictiveness_significance(history_df, block_size=size).first().p_value
        for size in (6000, 2000)
    )
    assert multi_block_p_value == pytest.approx(single_block_p_value, abs=0.05)


def test_multi_block_p_value_matches_full_series_permutation(spark):
    rng = np.random.default_rng(3)
    scores = rng.uniform(-1, 1, 25_000)
    returns = rng.standard_t(3, 25_000) / 1000
    centred_scores = scores - scores.mean()
    reference_p_value = np.mean(
        [
            abs(centred_scores @ rng.permutation(returns))
            >= abs(centred_scores @ returns)
            for _ in range(2000)
        ]
    )
    p_value = (
        predictiveness_significance(
            make_sentiment_returns_df(spark, "vel", scores.tolist(), returns)
        )
        .first()
        .p_value
    )
    assert 0.05 < reference_p_value < 0.95 and p_value == pytest.approx(
        reference_p_value, abs=0.05
    )


def test_returns_are_permuted_across_blocks(spark):
    # With one sample per block, permuting only within blocks would always reproduce the observed order.
    values = np.linspace(-0.1, 0.1, 12)
    history_df = make_sentiment_returns_df(spark, "vel", values.tolist(), values)
    assert predictiveness_significance(history_df, block_size=1).first().p_value < 0.01
