"""Test detection of sentiment-price divergence, volume bursts, timing clusters and campaigns."""

import statistics
from datetime import UTC, datetime, timedelta
from itertools import combinations
from random import Random

import pytest

from moodtape import schemas
from moodtape.operators import signals, timing
from moodtape.operators.campaigns import campaign_groups
from tests.comparing import assert_same_rows
from tests.rows import (
    time_at,
    collect_column,
    make_hit,
    make_hourly_snapshots_df,
    make_df,
)

# Consecutive ten-minute bins are first merged within time blocks. This timestamp falls on a block boundary.
BLOCK_BOUNDARY = datetime(1970, 1, 1, tzinfo=UTC) + 718 * 4096 * timedelta(minutes=10)


def make_hits_at_times(spark, timestamps):
    return make_df(
        spark,
        schemas.SEARCH_HITS,
        [
            make_hit(0, f"p{i}", created_at=timestamp)
            for i, timestamp in enumerate(timestamps)
        ],
    )


@pytest.mark.parametrize(
    ("sentiment", "flagged"),
    [(0.6, True), (0.15, True), (0.05, False), (-0.6, False), (None, False)],
)
def test_flags_divergence_when_sentiment_exceeds_threshold_and_price_falls(
    spark, sentiment, flagged
):
    snapshots_df = make_hourly_snapshots_df(
        spark,
        close=[100] * 5 + [95, 90, 85],
        average_sentiment=[0.9] * 6 + [0, sentiment],
    )
    result_df = signals.price_divergence(snapshots_df)
    assert collect_column(result_df, "price_trend", "hour") == pytest.approx(
        [None] * 6 + [-0.1, -0.15]
    )
    assert collect_column(result_df, "sentiment_price_divergence", "hour") == [
        False
    ] * 7 + [flagged]


def test_volume_burst_requires_increase_in_full_window_with_nonzero_variance(spark):
    result_df = signals.volume_bursts(
        make_hourly_snapshots_df(
            spark, mentions=[20] * 24 + [50] + [20] * 23 + [0, None, 90]
        )
    )
    zscores = collect_column(result_df, "mentions_zscore", "hour")
    assert zscores[:25] == pytest.approx([None] * 24 + [23 / 24**0.5])
    assert zscores[-3:] == pytest.approx([-23 / 24**0.5, None, None])
    assert collect_column(result_df.filter("volume_burst"), "hour") == [time_at(24)]


@pytest.mark.parametrize("level", [0, 10**12])
def test_zscore_threshold_is_inclusive_at_any_volume(spark, level):
    counts = [0, 0, 0, 0, 1, 5]
    assert counts[-1] - statistics.mean(counts) == 2 * statistics.stdev(counts)
    snapshots_df = make_hourly_snapshots_df(
        spark, mentions=[level + count for count in counts]
    )
    assert collect_column(
        signals.volume_bursts(snapshots_df, 6, 2), "volume_burst", "hour"
    )[-1]
    assert not collect_column(
        signals.volume_bursts(snapshots_df, 6, 2.001), "volume_burst", "hour"
    )[-1]


def test_sliding_windows_detect_cluster_missed_by_fixed_bins(spark):
    posts_df = make_hits_at_times(
        spark,
        [
            time_at(0, 4),
            time_at(0, 0),
            time_at(0, 2),
            time_at(6, 9),
            time_at(6, 10),
            time_at(6, 11),
            None,
        ],
    )
    assert_same_rows(
        timing.coordinated_timing(posts_df),
        [("vel", time_at(0), 3, ["p0", "p1", "p2"])],
    )
    assert sorted(collect_column(timing.coordinated_posts(posts_df), "post_id")) == [
        "p0",
        "p1",
        "p2",
    ]
    assert_same_rows(
        timing.sliding_timing_clusters(posts_df),
        [
            ("vel", time_at(0), time_at(0, 4), 3),
            ("vel", time_at(6, 9), time_at(6, 11), 3),
        ],
    )


@pytest.mark.parametrize("min_posts", [2, 3, 5])
def test_sliding_clusters_match_linear_scan_of_sorted_posts(spark, min_posts):
    rng = Random(min_posts)
    minutes = sorted(
        [*rng.choices(range(-900, 900), k=500), *range(-14, 14, 2), *[300] * 40]
    )
    clustered_indices = {
        i
        for start in range(len(minutes) - min_posts + 1)
        if minutes[start + min_posts - 1] - minutes[start] < 10
        for i in range(start, start + min_posts)
    }
    timestamps = [BLOCK_BOUNDARY + timedelta(minutes=minute) for minute in minutes]
    clusters = []
    for timestamp in (timestamps[i] for i in sorted(clustered_indices)):
        if not clusters or timestamp - clusters[-1][-1] >= timedelta(minutes=10):
            clusters.append([])
        clusters[-1].append(timestamp)
    clusters_df = timing.sliding_timing_clusters(
        make_hits_at_times(spark, timestamps), min_posts=min_posts
    )
    assert_same_rows(
        clusters_df,
        [("vel", cluster[0], cluster[-1], len(cluster)) for cluster in clusters],
    )


def test_campaign_groups_match_brute_force_connected_components(spark):
    rng = Random(5)
    # One chain is connected by alternating shared URLs and titles, and one same-URL sequence crosses a block boundary.
    post_specs = [
        (10 * step - 200, f"chain{step // 2}", f"Chain{(step + 1) // 2}")
        for step in range(40)
    ]
    post_specs += [(minute, "across", None) for minute in (-15, -5, 5, 15, 26)]
    post_specs += [
        (
            rng.randrange(-300, 300),
            rng.choice(["a", "A", "b", "", None]),
            rng.choice(["a", " A ", "a\t", " ", None]),
        )
        for _ in range(200)
    ]
    posts = [
        make_hit(
            0,
            f"p{post_number}",
            title,
            external_url=url,
            created_at=BLOCK_BOUNDARY + timedelta(minutes=minute),
        )
        for post_number, (minute, url, title) in zip(
            rng.sample(range(1000), len(post_specs)), post_specs
        )
    ]

    def get_match_keys(post):
        keys = {
            ("link", post["external_url"]),
            ("title", (post["title"] or "").strip(" ").lower()),
        }
        return {key for key in keys if key[1]}

    components = {
        post["post_id"]: frozenset([(post["post_id"], post["created_at"])])
        for post in posts
    }
    for left, right in combinations(posts, 2):
        if abs(left["created_at"] - right["created_at"]) <= timedelta(
            minutes=10
        ) and get_match_keys(left) & get_match_keys(right):
            merged = components[left["post_id"]] | components[right["post_id"]]
            components.update({post_id: merged for post_id, _ in merged})
    expected = [
        (
            post_id,
            min(component)[0],
            len(component),
            min(created_at for _, created_at in component),
        )
        for post_id, component in components.items()
        if len(component) >= 3
    ]
    assert_same_rows(
        campaign_groups(make_df(spark, schemas.SEARCH_HITS, posts)), expected
    )
