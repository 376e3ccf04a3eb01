"""Test feed parsing, search matching and hit deduplication. All posts are synthetic."""

from datetime import timedelta
from itertools import combinations

import os

import pytest

from moodtape import schemas
from moodtape.defaults import default_catalog
from moodtape.operators import attention, feed, posts, search
from moodtape.session import session_settings
from moodtape.sources.feed_folder import read_feed_folder
from tests.comparing import assert_same_rows, to_records
from tests.rows import time_at, coin, collect_column, make_feed_line, make_hit, make_df


def test_parse_posts_nulls_only_mistyped_fields_and_keeps_latest_valid_line(spark):
    lines = [
        make_feed_line(5, "a", "first", time_at(0), num_comments=3),
        make_feed_line(
            1,
            "a",
            "café",
            time_at(1),
            num_comments="many",
            created_utc="soon",
            permalink="/r/a",
            selftext="",
        ),
        {
            "line_id": 9,
            "received_at": time_at(2),
            "payload": '{"id": "a", "title": "cut o',
        },
    ]
    lines_df = make_df(spark, schemas.FEED_LINES, lines)
    assert_same_rows(
        feed.parse_posts(lines_df, "site"),
        [("a", "Porch", "café", "", None, None, "site/r/a", None)],
    )
    assert to_records(feed.rejected_lines(lines_df)) == lines[2:]


def test_keeps_last_edit_in_feed_file_across_input_splits(spark, tmp_path):
    edits = [make_feed_line(0, "a", f"edit {i}")["payload"] for i in range(500)]
    (tmp_path / "feed.jsonl").write_text("\n".join([*edits, "not json"]))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        lines_df = read_feed_folder(spark, str(tmp_path))
        assert collect_column(feed.parse_posts(lines_df), "title") == ["edit 499"]
        assert collect_column(feed.rejected_lines(lines_df), "payload") == ["not json"]


@pytest.mark.parametrize("split_bytes", ["40", "128m"])
def test_line_ids_are_consecutive_across_files_with_same_mtime_for_any_split_size(
    spark, tmp_path, split_bytes
):
    for filename, titles in {
        "a.jsonl": ["one", "two", "three"],
        "b.jsonl": ["edited"],
    }.items():
        (tmp_path / filename).write_text(
            "\n".join(
                [
                    "not json",
                    *(make_feed_line(0, "a", title)["payload"] for title in titles),
                ]
            )
        )
        os.utime(tmp_path / filename, (0, 0))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        lines_df = read_feed_folder(spark, str(tmp_path))
    assert collect_column(feed.parse_posts(lines_df), "title") == ["edited"]
    assert_same_rows(
        feed.rejected_lines(lines_df).select("line_id", "payload"),
        [(1, "not json"), (5, "not json")],
    )


def test_rejects_object_and_array_ids_but_accepts_json_like_strings(spark):
    ids = ["{}", "[]", '{"a": [1]}', "[{}, null]", '"{}"', '"[1]"', "7"]
    lines_df = make_df(
        spark,
        schemas.FEED_LINES,
        [
            (line_id, time_at(), f'{{"id": {id_json}}}')
            for line_id, id_json in enumerate(ids)
        ],
    )
    assert collect_column(feed.rejected_lines(lines_df), "line_id", "line_id") == [
        0,
        1,
        2,
        3,
    ]
    assert collect_column(feed.parse_posts(lines_df), "post_id", "post_id") == [
        "7",
        "[1]",
        "{}",
    ]


def test_search_plan_skips_blank_entries_without_reranking_and_applies_subreddit_override(
    spark,
):
    catalog_df = make_df(
        spark,
        schemas.COINS,
        [coin("vel", [None, "v", "v"], ["", "Porch"]), coin("tor", ["t"], [])],
    )
    assert_same_rows(
        search.search_plan(catalog_df),
        [("vel", 2, 2, "Porch", "v"), ("vel", 2, 3, "Porch", "v")],
    )
    assert_same_rows(
        search.search_plan(catalog_df, ["tor"], "Lounge"),
        [("tor", 1, 1, "Lounge", "t")],
    )


def test_search_plan_expands_default_catalog_and_rejects_unknown_coins(spark):
    assert search.search_plan(default_catalog(spark)).count() == 28
    with pytest.raises(ValueError, match="lacks these coins: vel"):
        search.search_plan(default_catalog(spark), ["bitcoin", "vel"])


@pytest.mark.parametrize("max_broadcast_bytes", [0, search.MAX_BROADCAST_BYTES])
def test_terms_match_literally_between_word_boundaries(spark, max_broadcast_bytes):
    expected_terms = {
        "buy $VEL now": ["vel", "$vel"],
        "velocity and xvel and vel2": [],
        "us$vel_": ["vel"],
        "Vel Wave!": ["vel", "vel wave"],
        "vel  wave": ["vel"],
        "marax mar.x": ["Mar.X"],
        "tor++x tor+": [],
        "(tor++)": ["tor++"],
        "up🚀": [],
        "up 🚀🚀": ["🚀"],
    }
    catalog_df = make_df(
        spark,
        schemas.COINS,
        [coin("vel", ["vel", "$vel", "vel wave", "Mar.X", "tor++", "🚀"])],
    )
    rows = [(title, "PORCH", title, None) for title in expected_terms] + [
        ("elsewhere", "Lounge", "vel", None)
    ]
    index = search.SearchIndex.build(
        search.search_plan(catalog_df), max_broadcast_bytes
    )
    matches_df = index.match(
        make_df(
            spark, "post_id string, subreddit string, title string, body string", rows
        )
    )
    assert index.fits_broadcast == bool(max_broadcast_bytes)
    assert_same_rows(
        matches_df.select("post_id", "search_term"),
        [(title, term) for title in expected_terms for term in expected_terms[title]],
    )


def test_limit_applies_per_search_before_deduplication(spark):
    search_plan_df = search.search_plan(
        make_df(spark, schemas.COINS, [coin("vel", ["vel", "quor"])])
    )
    post_specs = [("new", "vel", 3), ("both", "vel quor", 2), ("old", "quor", 1)]
    lines = [
        make_feed_line(hour, post_id, title, created_utc=time_at(hour).timestamp())
        for post_id, title, hour in post_specs
    ]
    collected_df = search.collect_feed_posts(
        feed.parse_posts(make_df(spark, schemas.FEED_LINES, lines)),
        search_plan_df,
        time_at(9),
        limit=1,
    )
    assert_same_rows(
        collected_df.select("post_id", "search_term"),
        [("new", "vel"), ("both", "quor")],
    )


def test_dedup_keeps_entire_first_hit_of_latest_run(spark):
    hits = [
        make_hit(1, "a", "old", fetched_at=time_at(1)),
        make_hit(7, "a", None, search_term="first"),
        make_hit(7, "a", None, search_term="first"),
        make_hit(8, "a", "later in the run"),
        make_hit(9, "a", "other coin", coin="tor"),
    ]
    deduped_df = posts.dedup_posts(make_df(spark, schemas.SEARCH_HITS, hits)).select(
        "coin", "search_term", "title", "hits"
    )
    assert_same_rows(
        deduped_df, [("vel", "first", None, 3), ("tor", "vel", "other coin", 1)]
    )


def test_one_month_lookback_uses_latest_hit_per_post_as_of_run_time(spark):
    run_time = time_at(48)
    hits = [
        make_hit(1, "at the run", created_at=run_time),
        make_hit(2, "a month old", created_at=run_time - timedelta(days=30)),
        make_hit(3, "fetched later", fetched_at=time_at(49)),
        make_hit(4, "lost its date", fetched_at=time_at(1)),
        make_hit(5, "lost its date", created_at=None),
    ]
    assert collect_column(
        posts.select_recent_hits(
            make_df(spark, schemas.SEARCH_HITS, hits), run_time, None
        ),
        "post_id",
    ) == ["at the run"]


def test_merges_sources_with_different_schemas(spark):
    search_df = make_df(
        spark,
        "coin string, post_id string, title string",
        [("vel", "a", None), ("vel", "b", "B")],
    )
    feed_df = make_df(
        spark,
        "post_id string, coin string, title string, url string",
        [("a", "vel", "A", "u"), ("c", "vel", "C", "u")],
    )
    expected = [
        ("vel", "a", "both", None, None),
        ("vel", "b", "search", "B", None),
        ("vel", "c", "feed", "C", "u"),
    ]
    assert_same_rows(posts.merge_post_sources(search_df, feed_df), expected)


def test_co_mentions_emit_each_pair_once_when_coin_count_exceeds_tile_size(spark):
    coin_names = [f"coin{i:03}" for i in range(300)]
    hits_df = make_df(
        spark,
        schemas.SEARCH_HITS,
        [make_hit(i, "a", coin=name) for i, name in enumerate(coin_names)],
    )
    assert_same_rows(
        attention.coin_co_mentions(hits_df),
        [(*pair, 1, 1, 1, 1.0) for pair in combinations(coin_names, 2)],
    )
