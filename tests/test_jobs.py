"""Tests for batch job options, outputs, reports and crash recovery. The posts are synthetic."""

import random
from dataclasses import replace
from pathlib import Path

import pytest

from moodtape import schemas
from moodtape.jobs import history
from moodtape.jobs.backfill import run_backfill
from moodtape.jobs.correction import correct_history
from moodtape.jobs.run import (
    HOURS_EXPORT,
    POSTS_EXPORT,
    RunInputs,
    RunOptions,
    run_pipeline,
    run_schedule,
)
from moodtape.models.classifiers import LexiconClassifier
from moodtape.models.judges import PythonJudge
from moodtape.operators.backtest import backtest_sources
from moodtape.operators.hourly import hourly_personas
from moodtape.sources.csv_store import write_csv_snapshots
from moodtape.sources.exports import read_export
from moodtape.sources.snapshot_store import SnapshotStore
from tests.comparing import assert_same_rows
from tests.counting import make_counting_classifier
from tests.faults import SimulatedCrash, stop_before_commit
from tests.rows import (
    time_at,
    make_candle,
    coin,
    collect_column,
    make_hit,
    make_response,
    make_hourly_snapshots_df,
    make_df,
)


@pytest.fixture
def inputs(spark):
    responses = [
        make_response(
            1,
            [make_candle(time_at(hour), 100 + hour**2) for hour in range(3)],
            fetched_at=time_at(3),
        ),
        make_response(
            2,
            [make_candle(time_at(hour), 100 + hour**3) for hour in range(2, 6)],
            fetched_at=time_at(6),
        ),
        make_response(
            3, [make_candle(time_at())], pair="TORUSD", fetched_at=time_at(3)
        ),
        make_response(4, "<html>", http_status=502, fetched_at=time_at(3)),
    ]
    hits = [
        make_hit(
            hour,
            f"p{hour}",
            f"moon {hour}",
            created_at=time_at(hour, 5),
            fetched_at=time_at(hour, 30),
        )
        for hour in range(5)
    ] + [
        make_hit(
            7,
            "p0",
            "moon 0",
            coin="tor",
            created_at=time_at(0, 5),
            fetched_at=time_at(1),
        ),
        make_hit(
            8,
            "side",
            "dump",
            subreddit="Lounge",
            created_at=time_at(4),
            fetched_at=time_at(5),
        ),
        make_hit(9, "stray", "moon", coin="unlisted", fetched_at=time_at(1)),
    ]
    return RunInputs(
        catalog=make_df(spark, schemas.COINS, [coin("vel"), coin("tor"), coin("idle")]),
        candle_responses=make_df(spark, schemas.CANDLE_RESPONSES, responses),
        classifier=LexiconClassifier({"moon": 1, "dump": -1}),
        search_hits=make_df(spark, schemas.SEARCH_HITS, hits),
    )


def test_run_produces_exports_report_and_quarantine_table(spark, tmp_path, inputs):
    result = run_pipeline(inputs, RunOptions(time_at(6), signals=True), str(tmp_path))
    assert_same_rows(
        result.coin_report,
        [("vel", 6, 0, 0, 0), ("tor", 1, 0, 0, 0), ("idle", 0, 0, 0, 0)],
    )
    assert_same_rows(
        read_export(spark, f"{result.folder}/{HOURS_EXPORT}", result.hours.schema),
        result.hours,
    )
    (csv_path,) = Path(result.folder, HOURS_EXPORT, "coin=vel").glob("*.csv")
    header, *lines = csv_path.read_text().splitlines()
    assert (header.split(","), lines) == (schemas.SNAPSHOT.names, sorted(lines))
    quarantined_df = spark.read.parquet(f"{result.folder}/quarantine/candle_responses")
    assert_same_rows(
        quarantined_df.select("payload", "reason"), [("<html>", "http_error")]
    )


@pytest.mark.parametrize(
    ("options", "expected"),
    [
        (
            {"post_limit": 1, "candle_limit": 3},
            [(time_at(3), 0.0, 0), (time_at(4), 0.0, 2), (time_at(5), 0.0, 0)],
        ),
        (
            {"subreddit": "lounge", "candle_limit": 2},
            [(time_at(4), -1.0, 1), (time_at(5), 0.0, 0)],
        ),
    ],
)
def test_run_applies_limits_and_coin_and_subreddit_filters(
    tmp_path, inputs, options, expected
):
    result = run_pipeline(
        inputs,
        RunOptions(time_at(6), coins=["vel"], export_csv=False, **options),
        str(tmp_path),
    )
    assert_same_rows(
        result.hours.select("hour", "average_sentiment", "mentions"), expected
    )


@pytest.mark.parametrize(
    ("options", "complaint"),
    [
        ({"coins": ["nope"]}, "lacks"),
        ({"horizon": 0}, "horizon"),
        ({"post_limit": 0}, "at least 1"),
        ({"use_personas": True}, "needs a judge"),
    ],
)
def test_run_rejects_invalid_options_before_writing(
    tmp_path, inputs, options, complaint
):
    with pytest.raises(ValueError, match=complaint):
        run_pipeline(inputs, RunOptions(time_at(6), **options), str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_outputs_are_consistent_with_nondeterministic_judge(spark, tmp_path, inputs):
    def judge_randomly(prompt, text):
        return random.choice(["positive", "negative"]), f"whim {random.random()}"

    nondeterministic_inputs = replace(inputs, judge=PythonJudge(lambda: judge_randomly))
    result = run_pipeline(
        nondeterministic_inputs,
        RunOptions(time_at(6), use_personas=True, backtest=True),
        str(tmp_path),
    )
    exported_df = read_export(
        spark, f"{result.folder}/{POSTS_EXPORT}", result.posts.schema
    )
    assert_same_rows(exported_df, result.posts)
    assert_same_rows(
        result.backtest.drop("position"),
        backtest_sources(result.hours, hourly_personas(exported_df)),
    )
    first_reasoning, second_reasoning = collect_column(
        exported_df.filter("post_id = 'p0'"), "contrarian_reasoning"
    )
    assert first_reasoning == second_reasoning


def test_schedule_resumes_from_uncommitted_run(spark, tmp_path, inputs):
    store = SnapshotStore(spark, str(tmp_path / "store"))
    output_dir = str(tmp_path / "runs")
    runs = [RunOptions(time_at(hour), export_csv=False) for hour in (3, 6)]
    with stop_before_commit(2), pytest.raises(SimulatedCrash):
        run_schedule(inputs, runs, output_dir, store)
    assert_same_rows(store.load().groupBy("snapshot_ts").count(), [(time_at(3), 4)])

    assert len(run_schedule(inputs, runs, output_dir, store)) == 1
    assert run_schedule(inputs, runs, output_dir, store) == []
    assert_same_rows(
        store.load().groupBy("snapshot_ts").count(), [(time_at(3), 4), (time_at(6), 7)]
    )
    assert collect_column(
        history.load_history(spark, store, ["vel"]), "close", "hour"
    ) == [100, 101, 108, 127, 164, 225]


def test_overlapping_runs_classify_unchanged_text_once(
    spark, tmp_path, inputs, loads, calls
):
    runs = [RunOptions(time_at(hour), export_csv=False) for hour in (3, 6)]
    instrumented_inputs = replace(
        inputs, classifier=make_counting_classifier(loads, calls)
    )
    _, last_result = run_schedule(
        instrumented_inputs,
        runs,
        str(tmp_path / "runs"),
        SnapshotStore(spark, str(tmp_path / "store")),
    )
    assert (
        sorted(collect_column(last_result.posts, "sentiment"))
        == ["dump"] + ["moon"] * 6
    )
    assert calls.value == 6


def test_correction_writes_only_stale_or_missing_hours_for_requested_coins_and_is_idempotent(
    spark, tmp_path, inputs
):
    def run_correction(hour):
        source_dfs = inputs.catalog, inputs.candle_responses, inputs.search_hits
        return correct_history(
            *source_dfs, inputs.classifier, store_path, time_at(hour), ["vel"]
        )

    store_path = str(tmp_path / "store")
    initial_result = run_pipeline(
        inputs,
        RunOptions(time_at(3), coins=["vel"], export_csv=False),
        str(tmp_path / "runs"),
    )
    write_csv_snapshots(initial_result.hours, store_path, time_at(3))
    with pytest.raises(ValueError, match="newest"):
        run_correction(3)
    correction = run_correction(24)
    assert_same_rows(
        correction.keys,
        [("vel", "sentiment/vel/dt=2025-12-02/vel_20251202T120000Z.csv")],
    )
    expected = [
        (108.0, 1, "stale"),
        (127.0, 1, "missing"),
        (164.0, 2, "missing"),
        (225.0, 0, "missing"),
    ]
    assert_same_rows(correction.rows.select("close", "mentions", "reason"), expected)
    assert run_correction(24).keys.count() == 0


def test_backfill_overwrites_previous_output(spark, tmp_path, inputs):
    def backfill(hits_df):
        return run_backfill(
            inputs.catalog,
            inputs.candle_responses,
            hits_df,
            inputs.classifier,
            str(tmp_path),
        )

    assert backfill(inputs.search_hits).posts.count() == 8
    rerun_result = backfill(
        make_df(spark, schemas.SEARCH_HITS, [make_hit(1, "a", "🚀")])
    )
    assert (
        rerun_result.posts.count(),
        rerun_result.failed_classifications,
        rerun_result.rejected_responses.count(),
    ) == (1, 1, 1)
    assert sorted(collect_column(rerun_result.hours, "mentions")) == [0] * 6 + [1]


def make_snapshot_file(suffix, *hourly_closes):
    lines = [f"{close},{time_at(hour)},x" for hour, close in hourly_closes]
    return f"sentiment/vel/dt=2026-01-12/vel_{suffix}.csv", "\n".join(
        ["close,hour,note", *lines, "cut off"]
    )


def test_reports_requested_coins_without_history(spark, tmp_path):
    files_df = make_df(
        spark,
        schemas.SNAPSHOT_FILES,
        [
            make_snapshot_file("a", (0, 1), (1, 2)),
            make_snapshot_file("b", (1, 3), (2, 4)),
        ],
    )
    backtest = history.backtest_history(spark, files_df, ["vel", "tor"], horizon=2)
    assert (
        collect_column(backtest.results, "hours"),
        backtest.coins_without_history,
    ) == ([3], ["tor"])
    signals = history.report_history_signals(spark, files_df, str(tmp_path), ["vel"])
    assert_same_rows(
        signals.counts.select("coin", "divergence_hours", "burst_hours"),
        [("vel", 0, 0)],
    )


def test_merge_is_atomic_and_idempotent(spark, tmp_path):
    newer_file = make_snapshot_file("20260112T050000Z", (0, ""))
    same_timestamp_file = make_snapshot_file("20260112T040000Z", (1, 9))
    files_df = make_df(
        spark,
        schemas.SNAPSHOT_FILES,
        [
            newer_file,
            same_timestamp_file,
            make_snapshot_file("undated", (2, 9), (3, 9)),
        ],
    )
    target_table = history.history_table(spark, str(tmp_path))

    history.initialize_history_table(
        make_hourly_snapshots_df(spark, close=[1, 2, 3]), str(tmp_path)
    )
    with stop_before_commit(2), pytest.raises(SimulatedCrash):
        history.merge_snapshot_files(files_df, str(tmp_path))
    assert collect_column(target_table.read(), "close", "hour") == [1, 2, 3]
    for _ in range(2):
        history.initialize_history_table(
            make_hourly_snapshots_df(spark, close=[1, 2, 3]), str(tmp_path)
        )
        history.merge_snapshot_files(files_df, str(tmp_path))
        expected = [
            (time_at(0), None, "replaced"),
            (time_at(1), 2.0, "kept"),
            (time_at(2), 3.0, "kept"),
            (time_at(3), 9.0, "inserted"),
        ]
        assert_same_rows(
            target_table.read().select("hour", "close", "outcome"), expected
        )


def test_compaction_is_retryable_and_idempotent(spark, tmp_path):
    rows = [
        {
            "coin": "vel",
            "hour": time_at(),
            "snapshot_ts": time_at(snapshot_hour),
            "close": snapshot_hour,
        }
        for snapshot_hour in (1, 2, 2, 3, 3, 4)
    ]
    snapshots_df = make_df(spark, schemas.SNAPSHOT_ROWS, rows)
    compacted_table = history.compacted_snapshot_table(spark, str(tmp_path))
    with stop_before_commit(), pytest.raises(SimulatedCrash):
        history.compact_snapshots(snapshots_df, time_at(2), str(tmp_path))
    counts_df = history.compact_snapshots(snapshots_df, time_at(2), str(tmp_path))
    assert_same_rows(
        counts_df.drop("coin"),
        [
            (time_at(1), 1, 0),
            (time_at(2), 2, 1),
            (time_at(3), 2, 1),
            (time_at(4), 1, 1),
        ],
    )
    history.compact_snapshots(compacted_table.read(), time_at(2), str(tmp_path))
    assert collect_column(compacted_table.read(), "close", "snapshot_ts") == [2, 3, 4]
