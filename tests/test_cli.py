"""End-to-end CLI tests, from running the pipeline to backtesting its stored output."""

import os
from itertools import chain

import pytest

from moodtape.cli import main
from moodtape.learning.text_models import LearnedClassifier
from moodtape.operators.scoring import score_sentiment
from tests.comparing import assert_same_rows, run_named_sql
from tests.rows import collect_column, make_feed_line


def load_optimist():
    return lambda texts: [("positive", 1.0)] * len(texts)


def connect_pessimist():
    return lambda prompt, text: ("negative", "It will end badly.")


def run_cli(tables_dir, output_dir, *extra_args):
    main(
        [
            "run",
            "--tables",
            tables_dir,
            "--output",
            str(output_dir),
            "--run-time",
            "2025-12-07T00:00",
            *extra_args,
        ]
    )


def test_parquet_and_csv_stores_produce_same_history_backtest(
    spark, tmp_path, tiny_data, capsys
):
    store_paths = {
        "--store": str(tmp_path / "parquet"),
        "--csv-store": str(tmp_path / "csv"),
    }
    run_cli(
        tiny_data,
        tmp_path,
        "--use-personas",
        "--backtest",
        "--signals",
        "--from-feed",
        *chain(*store_paths.items()),
    )
    assert "doomer_bear" in capsys.readouterr().out
    for option, store_path in store_paths.items():
        main(
            [
                "history",
                option,
                store_path,
                "--signals",
                "--output",
                f"{store_path}-report",
                "--coin",
                "velquorin",
                "absent",
            ]
        )
    parquet_backtest_df, csv_backtest_df = (
        spark.read.parquet(f"{store_path}-report/backtest")
        for store_path in store_paths.values()
    )
    assert parquet_backtest_df.count() == 1
    assert_same_rows(parquet_backtest_df, csv_backtest_df)


def test_loads_models_by_import_path(spark, tmp_path, tiny_data):
    # NOTE: These import paths are resolved at runtime and must match the factory names defined above.
    model_args = [
        "--classifier",
        f"{__name__}:load_optimist",
        "--judge",
        f"{__name__}:connect_pessimist",
    ]
    run_cli(tiny_data, tmp_path, "--use-personas", "--batch-size", "16", *model_args)
    posts_df = spark.read.parquet(f"{tmp_path}/*/posts")
    assert_same_rows(
        posts_df.select("sentiment_score", "contrarian_score").distinct(), [(1, -1)]
    )


def test_run_reads_posts_from_jsonl_directory(spark, tmp_path, tiny_data):
    (tmp_path / "feed").mkdir()
    post_payload = make_feed_line(1, "a", "velquorin is up", subreddit="AllCoinPorch")[
        "payload"
    ]
    (tmp_path / "feed" / "lines.jsonl").write_text(post_payload)
    os.utime(tmp_path / "feed" / "lines.jsonl", (0, 0))
    run_cli(
        tiny_data,
        tmp_path / "runs",
        "--feed-folder",
        str(tmp_path / "feed"),
        "--coin",
        "velquorin",
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/runs/*/posts").select("coin", "post_id"),
        [("velquorin", "a")],
    )


def test_backfill_writes_output_tables(spark, tmp_path, tiny_data):
    main(["backfill", "--tables", tiny_data, "--output", str(tmp_path)])
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "hours",
        "posts",
        "rejected_responses",
    ]


def test_named_query_writes_result(spark, tmp_path, tiny_data):
    main(
        [
            "query",
            "search_plan",
            "--tables",
            tiny_data,
            "--output",
            str(tmp_path / "plan"),
        ]
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "plan" / "result")),
        run_named_sql(tiny_data, "search_plan"),
    )


def test_query_writes_snapshots_under_output_dir_for_audit_and_correction(
    spark, tmp_path, tiny_data
):
    main(
        [
            "query",
            "write_snapshots",
            "--tables",
            tiny_data,
            "--output",
            str(tmp_path / "query"),
        ]
    )
    store_path = tmp_path / "query" / "saved"
    object_keys = collect_column(
        spark.read.parquet(str(tmp_path / "query" / "result")), "object_key"
    )
    assert object_keys and all((store_path / key).is_file() for key in object_keys)
    common_args = ["--csv-store", str(store_path), "--output", str(tmp_path)]
    main(["correct", "--tables", tiny_data, "--coin", "velquorin", *common_args])
    main(["audit", *common_args])
    assert collect_column(spark.read.parquet(str(tmp_path / "audit")), "state") == [
        "ok"
    ] * (len(object_keys) + 1)


def test_run_uses_classifier_saved_by_query(spark, tmp_path, tiny_data):
    main(
        [
            "query",
            "learn_sentiment_classifier",
            "--tables",
            tiny_data,
            "--output",
            str(tmp_path / "query"),
        ]
    )
    model_path = str(tmp_path / "query" / "saved" / "model")
    run_cli(tiny_data, tmp_path / "runs", "--saved-classifier", model_path)
    posts_df = spark.read.parquet(f"{tmp_path}/runs/*/posts")
    expected_df = score_sentiment(
        posts_df.select("post_id", "title", "body"), LearnedClassifier.load(model_path)
    )
    assert_same_rows(posts_df.select(*expected_df.columns), expected_df)


def test_horizon_below_one_is_usage_error(capsys):
    with pytest.raises(SystemExit):
        main(["history", "--store", "store", "--output", "report", "--horizon", "0"])
    assert "must be at least 1" in capsys.readouterr().err
