"""Edge-case tests for column expressions. The malformed inputs are synthetic."""

import math
from datetime import UTC, date, datetime

from pyspark.sql.functions import col, lit

from moodtape import schemas
from moodtape.functions import documents, numbers, statistics, text, times
from tests.rows import collect_column, make_df


def evaluate(spark, data_type, values, column_fn):
    df = make_df(spark, f"place int, value {data_type}", enumerate(values))
    return collect_column(
        df.withColumn("result", column_fn(col("value"))), "result", "place"
    )


def utc_datetime(*components):
    return datetime(*components, tzinfo=UTC)


def test_repeated_dst_hour_maps_to_distinct_buckets(spark):
    timestamps = [
        utc_datetime(2024, 11, 3, 5, 30),
        utc_datetime(2024, 11, 3, 6, 30),
        None,
    ]
    assert evaluate(spark, "timestamp", timestamps, times.hour_bucket) == [
        utc_datetime(2024, 11, 3, 5),
        utc_datetime(2024, 11, 3, 6),
        None,
    ]


def test_hour_bucket_respects_half_hour_utc_offset(spark):
    buckets = evaluate(
        spark,
        "timestamp",
        [utc_datetime(2024, 1, 1, 7, 10)],
        lambda ts: times.hour_bucket(ts, "Asia/Kolkata"),
    )
    assert buckets == [utc_datetime(2024, 1, 1, 6, 30)]


def test_pre_epoch_periods_round_down(spark):
    timestamps = [utc_datetime(1969, 12, 31, 23, 59, 59), utc_datetime(1970, 1, 1)]
    assert evaluate(
        spark, "timestamp", timestamps, lambda ts: times.period_index(ts, times.HOUR)
    ) == [-1, 0]
    assert (
        evaluate(spark, "timestamp", timestamps, times.local_date)
        == [date(1969, 12, 31)] * 2
    )


def test_local_text_omits_zero_fractional_seconds_and_round_trips(spark):
    timestamps = [
        utc_datetime(2025, 11, 2, 5),
        utc_datetime(2025, 11, 2, 6, 59, 59, 999000),
        None,
    ]
    formatted = evaluate(spark, "timestamp", timestamps, times.local_text)
    assert formatted == [
        "2025-11-02 01:00:00-04:00",
        "2025-11-02 01:59:59.999000-05:00",
        None,
    ]
    assert evaluate(spark, "string", formatted, times.parse_local_text) == timestamps


def test_missing_offsets_and_invalid_dates_parse_to_null(spark):
    invalid_timestamps = [
        "2025-11-02 01:00:00",
        "2025-02-30 01:00:00-05:00",
        "2025-11-02 01:00:00-05:00\n",
    ]
    assert (
        evaluate(spark, "string", invalid_timestamps, times.parse_local_text)
        == [None] * 3
    )
    run_timestamps = [
        times.format_run_timestamp(datetime(2025, 11, 2, 7, 58, 20)),
        "20251302T075820Z",
        "",
    ]
    assert evaluate(spark, "string", run_timestamps, times.parse_run_stamp) == [
        utc_datetime(2025, 11, 2, 7, 58, 20),
        None,
        None,
    ]


def test_from_epoch_seconds_preserves_fraction_and_returns_null_out_of_range(spark):
    timestamps = evaluate(
        spark, "double", [1.25, 1e300, math.nan], times.from_epoch_seconds
    )
    assert timestamps == [utc_datetime(1970, 1, 1, 0, 0, 1, 250000), None, None]


def test_malformed_and_non_finite_numbers_parse_to_null(spark):
    raw_values = [
        "3.0",
        "-1e2",
        "2.5",
        "nan",
        "Infinity",
        "1e999",
        "1d",
        " 1",
        "",
        None,
    ]
    assert (
        evaluate(spark, "string", raw_values, numbers.parse_decimal)
        == [3.0, -100.0, 2.5] + [None] * 7
    )
    assert (
        evaluate(spark, "string", raw_values, numbers.parse_count)
        == [3, -100] + [None] * 8
    )


def test_parse_count_is_exact_beyond_double_precision(spark):
    assert evaluate(
        spark, "string", [f"{2**63 - 1}.0", str(2**63)], numbers.parse_count
    ) == [2**63 - 1, None]


def test_json_parser_accepts_only_single_complete_document(spark):
    valid_json = '{"id": "a"}'
    with_trailing_content = [
        valid_json + suffix
        for suffix in (" x", "]", "}", ",null]", ',"id": "b"', f",{valid_json}")
    ]
    malformed = [
        valid_json[:-1],
        "{'id': 'a'}",
        f"[{valid_json}]",
        '{"id": "a", "title": "unclosed\t, "url": "u"}',
        "",
        None,
    ]
    payloads = [f" {valid_json}\n", *with_trailing_content, *malformed]
    ids = evaluate(
        spark,
        "string",
        payloads,
        lambda value: documents.parse_json_document(value, schemas.SUBMISSION)["id"],
    )
    assert ids == ["a"] + [None] * (len(payloads) - 1)


def test_compose_text_keeps_separator_when_title_or_body_is_null(spark):
    posts_df = make_df(
        spark,
        "place int, title string, body string",
        [(0, "Up", None), (1, None, "down"), (2, None, None)],
    )
    assert collect_column(
        posts_df.withColumn("text", text.compose_text()), "text", "place"
    ) == ["Up ", " down", " "]


def test_label_score_is_case_insensitive_and_null_for_unknown_labels(spark):
    labels = ["POSITIVE", "Neutral", "negative", "positive ", "mixed", None]
    assert evaluate(spark, "string", labels, text.label_score) == [
        1,
        0,
        -1,
        None,
        None,
        None,
    ]


def test_score_spread_is_null_if_any_score_is_null(spark):
    assert evaluate(
        spark, "array<int>", [[1, 0, -1], [1, 1], [1, None]], text.score_spread
    ) == [2, 0, None]


def test_correlation_is_null_for_constant_series_across_partitions(spark):
    df = spark.range(1000, numPartitions=7).select(
        lit(0.1).alias("x"), (col("id") / 3).alias("y")
    )
    assert df.agg(statistics.pearson(col("x"), col("y"))).first()[0] is None
