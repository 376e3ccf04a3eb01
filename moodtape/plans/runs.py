"""Queries for end-to-end pipeline runs, scheduled runs and backfills."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from moodtape import schemas
from moodtape.jobs.backfill import run_backfill
from moodtape.jobs.correction import correct_history
from moodtape.jobs.run import (
    POSTS_EXPORT,
    RunInputs,
    RunOptions,
    RunResult,
    run_pipeline,
    run_schedule,
)
from moodtape.operators.history import latest_history
from moodtape.operators.scoring import persona_columns
from moodtape.plans.settings import (
    CORRECTION_TIME,
    FORUM_SITE,
    RUN_TIME,
    SCHEDULED_RUN_TIMES,
)
from moodtape.plans.views import Views
from moodtape.sources.csv_store import write_csv_snapshots
from moodtape.sources.exports import read_export
from moodtape.sources.snapshot_store import SnapshotStore
from moodtape.sources.workspace import get_output_folder


def _build_search_inputs(views: Views) -> RunInputs:
    return RunInputs(
        views.coins,
        views.candle_responses,
        views.classifier,
        search_hits=views.search_hits,
    )


def _build_panel_inputs(views: Views) -> RunInputs:
    return replace(_build_search_inputs(views), judge=views.judge)


def _execute_run(
    inputs: RunInputs, options: RunOptions
) -> tuple[RunResult, SnapshotStore]:
    spark = inputs.catalog.sparkSession
    folder = get_output_folder(spark)
    store = SnapshotStore(spark, f"{folder}/snapshots")
    return run_pipeline(inputs, options, f"{folder}/runs", store), store


def sentiment_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the default pipeline and return the saved snapshot of each coin's latest bars with hourly sentiment."""
    _, store = _execute_run(
        _build_search_inputs(Views(spark, data_dir)), RunOptions(RUN_TIME)
    )
    return store.load(run_time=RUN_TIME).drop("snapshot_ts")


def feed_sentiment_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the default pipeline with posts from the raw feed instead of the remote search."""
    views = Views(spark, data_dir)
    inputs = replace(
        _build_search_inputs(views),
        search_hits=None,
        feed_lines=views.feed_lines,
        site=FORUM_SITE,
    )
    _, store = _execute_run(inputs, RunOptions(RUN_TIME, export_csv=False))
    return store.load(run_time=RUN_TIME).select(
        "coin", "hour", "close", *schemas.SENTIMENT_METRICS.names
    )


def persona_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline with personas and return the CSV export of posts scored by the classifier and ten personas."""
    result, _ = _execute_run(
        _build_panel_inputs(Views(spark, data_dir)),
        RunOptions(RUN_TIME, use_personas=True),
    )
    return read_export(
        spark, f"{result.folder}/{POSTS_EXPORT}", result.posts.schema
    ).select(
        *("coin", "post_id", "search_term", "num_comments", "created_at"),
        *("text", "sentiment", "confidence", "sentiment_score"),
        *persona_columns(),
    )


def persona_backtest_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline and rank the classifier and personas by how well they predict the forward return."""
    options = RunOptions(RUN_TIME, use_personas=True, backtest=True)
    return run_pipeline(
        _build_panel_inputs(Views(spark, data_dir)), options, get_output_folder(spark)
    ).backtest


def signal_report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline and report each coin's divergence hours, mention bursts and post clusters."""
    options = RunOptions(RUN_TIME, signals=True)
    return run_pipeline(
        _build_search_inputs(Views(spark, data_dir)), options, get_output_folder(spark)
    ).signals


def scheduled_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Execute three overlapping runs and return the deduplicated history with a snapshot count for each hour."""
    folder = get_output_folder(spark)
    store = SnapshotStore(spark, f"{folder}/snapshots")
    run_options = [
        RunOptions(run_time, export_csv=False) for run_time in SCHEDULED_RUN_TIMES
    ]
    run_schedule(
        _build_search_inputs(Views(spark, data_dir)),
        run_options,
        f"{folder}/runs",
        store,
    )
    snapshots = store.load().select(
        "coin", "hour", "snapshot_ts", "close", *schemas.SENTIMENT_METRICS.names
    )
    return latest_history(snapshots, count_as="snapshots")


def sentiment_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the hourly price and sentiment table from all landed data and return the stored result."""
    views = Views(spark, data_dir)
    output_folder = get_output_folder(spark)
    return run_backfill(
        views.coins,
        views.candle_responses,
        views.search_hits,
        views.classifier,
        output_folder,
    ).hours


def history_correction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct the hours that the default run left missing or stale in a CSV store and return the saved corrections."""
    views = Views(spark, data_dir)
    folder = get_output_folder(spark)
    result = run_pipeline(
        _build_search_inputs(views),
        RunOptions(RUN_TIME, export_csv=False),
        f"{folder}/runs",
    )
    write_csv_snapshots(result.hours, f"{folder}/store", RUN_TIME)
    source_tables = views.coins, views.candle_responses, views.search_hits
    corrections = correct_history(
        *source_tables, views.classifier, f"{folder}/store", CORRECTION_TIME
    ).rows
    return corrections.select(
        "coin",
        "hour",
        "object_key",
        "reason",
        "close",
        *schemas.SENTIMENT_METRICS.names,
    )
