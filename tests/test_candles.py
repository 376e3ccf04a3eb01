"""Tests for candle validation, parsing and deduplication. The malformed payloads are synthetic."""

import json

from moodtape import schemas
from moodtape.operators import candles
from moodtape.operators.reaction import post_price_reaction
from tests.comparing import assert_same_rows, to_records
from tests.rows import (
    time_at,
    make_candle,
    coin,
    collect_column,
    make_response,
    make_df,
)


def make_responses_df(spark, *rows):
    return make_df(spark, schemas.CANDLE_RESPONSES, rows)


def make_candles_with_override(field_index, value):
    candle = make_candle(time_at())
    candle[field_index] = value
    return [make_candle(time_at(-1)), candle]


def test_candle_closing_on_hour_boundary_is_assigned_to_next_hour(spark):
    candle = make_candle(time_at(), 105)
    candle[6] += 1
    (parsed,) = to_records(
        candles.parse_candles(
            make_responses_df(
                spark, make_response(1, [candle]), make_response(1, [candle])
            )
        )
    )
    assert (parsed["open_time"], parsed["close_time"], parsed["hour"]) == (
        time_at(),
        time_at(1),
        time_at(1),
    )
    assert (
        parsed["open"],
        parsed["close"],
        parsed["number_of_trades"],
        parsed["ignore"],
    ) == (100.0, 105.0, 5, "0")


def test_responses_are_accepted_or_rejected_with_first_matching_reason(spark):
    cases = [
        (None, {"candles": []}),
        (None, {"candles": json.dumps([make_candle(time_at())], indent=2)}),
        (None, {"candles": make_candles_with_override(4, 1.5e-7)}),
        ("http_error", {"candles": "oops", "http_status": 502}),
        ("http_error", {"candles": [], "http_status": None}),
        ("not_an_array", {"candles": None}),
        ("not_an_array", {"candles": '{"code": -2}'}),
        ("not_an_array", {"candles": json.dumps([make_candle(time_at())])[:-1]}),
        ("not_an_array", {"candles": "[] []"}),
        (
            "bad_shape",
            {
                "candles": [
                    *make_candles_with_override(4, "n/a"),
                    make_candle(time_at())[:11],
                ]
            },
        ),
        ("bad_shape", {"candles": [make_candle(time_at()), None]}),
        ("bad_shape", {"candles": make_candle(time_at())}),
        ("bad_number", {"candles": make_candles_with_override(4, "n/a")}),
        ("bad_number", {"candles": make_candles_with_override(4, "9" * 400)}),
        ("bad_number", {"candles": make_candles_with_override(10, None)}),
        ("bad_number", {"candles": make_candles_with_override(8, 5.0)}),
        ("bad_number", {"candles": make_candles_with_override(0, 10**18)}),
    ]
    responses_df = make_responses_df(
        spark,
        *(
            make_response(response_id, **fields)
            for response_id, (_, fields) in enumerate(cases)
        )
    )
    expected = [
        (response_id, reason) for response_id, (reason, _) in enumerate(cases) if reason
    ]
    assert_same_rows(
        candles.rejected_responses(responses_df).select("response_id", "reason"),
        expected,
    )
    assert set(collect_column(candles.parse_candles(responses_df), "response_id")) == {
        1,
        2,
    }


def test_refetch_requires_strictly_later_valid_response(spark):
    responses_df = make_responses_df(
        spark,
        make_response(1, None, fetched_at=time_at(0)),
        make_response(2, None, fetched_at=time_at(1)),
        make_response(3, [], fetched_at=time_at(1)),
        make_response(4, [], fetched_at=time_at(2), bar_interval="15m"),
    )
    flagged_df = candles.mark_refetched(
        candles.rejected_responses(responses_df), responses_df
    )
    assert_same_rows(
        flagged_df.select("response_id", "refetched"), [(1, True), (2, False)]
    )


def test_latest_bar_version_is_joined_to_all_coins_sharing_pair(spark):
    catalog_df = make_df(
        spark,
        schemas.COINS,
        [coin("vel"), coin("twin") | {"binance_pair": "VELUSD"}, coin("tor")],
    )
    responses_df = make_responses_df(
        spark,
        make_response(
            9,
            [make_candle(time_at(0), 1), make_candle(time_at(1), 2)],
            fetched_at=time_at(1),
        ),
        make_response(
            2,
            [
                make_candle(time_at(1), 3),
                make_candle(time_at(1), 4),
                make_candle(time_at(5), 0),
            ],
            fetched_at=time_at(6),
        ),
        make_response(1, [make_candle(time_at(1), 5)], fetched_at=time_at(6)),
    )
    bars_df = candles.hourly_bars(responses_df, catalog_df).select(
        "coin", "hour", "close"
    )
    expected_bars = [(time_at(0), 1.0), (time_at(1), 4.0), (time_at(5), 0.0)]
    assert_same_rows(
        bars_df, [(name, *bar) for name in ("vel", "twin") for bar in expected_bars]
    )
    assert_same_rows(
        candles.latest_bars(bars_df, 2),
        [(name, *bar) for name in ("vel", "twin") for bar in expected_bars[1:]],
    )


def test_returns_latest_15m_candles(spark):
    candles_15m = [
        make_candle(time_at(0, minute), minute, minutes=15)
        for minute in (0, 15, 30, 30, 45)
    ]
    responses_df = make_responses_df(
        spark,
        make_response(1, candles_15m, bar_interval="15m"),
        make_response(2, [make_candle(time_at(1))]),
    )
    current_df = candles.current_candles(
        responses_df, make_df(spark, schemas.COINS, [coin()]), "15m"
    )
    assert collect_column(
        candles.latest_bars(current_df, 3, time="open_time"), "close", "open_time"
    ) == [15, 30, 45]


def test_price_reaction_matches_brute_force_search(spark):
    closes = [
        (time_at(hour, minute), float(hour))
        for hour, minute in [(0, 59), (1, 0), (2, 30), (9, 59), (40, 10), (120, 0)]
    ]
    post_times = [
        time_at(hour, minute) for hour in range(-30, 150) for minute in (0, 10, 30, 59)
    ]

    def compute_expected_reaction(post_time):
        offset_closes = [
            ((time - post_time).total_seconds() / 3600, close) for time, close in closes
        ]
        price_before = next(
            (
                close
                for offset_hours, close in reversed(offset_closes)
                if -24 <= offset_hours <= 0
            ),
            None,
        )
        price_after = next(
            (close for offset_hours, close in offset_closes if 1 <= offset_hours <= 24),
            None,
        )
        return (
            price_before,
            price_after,
            (
                price_after / price_before - 1
                if price_before and price_after is not None
                else None
            ),
        )

    posts_df = make_df(
        spark,
        "coin string, created_at timestamp",
        [("vel", time) for time in [*post_times, None]] + [("tor", time_at())],
    )
    bars_df = make_df(
        spark,
        "coin string, hour timestamp, close_time timestamp, close double",
        [("vel", time.replace(minute=0), time, close) for time, close in closes],
    )
    unmatched_rows = [
        ("vel", None, None, None, None),
        ("tor", time_at(), None, None, None),
    ]
    assert_same_rows(
        post_price_reaction(posts_df, bars_df),
        [("vel", time, *compute_expected_reaction(time)) for time in post_times]
        + unmatched_rows,
    )
