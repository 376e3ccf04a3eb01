"""Queries that read, validate, merge and write snapshots from previous runs."""

from pyspark.sql import DataFrame, SparkSession

from moodtape.jobs import history as jobs
from moodtape.jobs.quarantine import quarantine_snapshot_lines
from moodtape.operators import history, snapshot_files
from moodtape.plans.settings import COMPACTION_CUTOFF, HISTORY_EXPORT_TIME
from moodtape.plans.views import Views
from moodtape.sources.csv_store import read_csv_run, write_csv_snapshots
from moodtape.sources.workspace import get_output_folder


def read_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all CSV snapshots into one typed table, even if their columns differ. Invalid lines are quarantined."""
    files = Views(spark, data_dir).snapshot_files
    quarantine_snapshot_lines(files, get_output_folder(spark))
    return snapshot_files.read_snapshots(files)


def snapshot_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each stored snapshot file is valid, partially corrupt or unusable."""
    return snapshot_files.audit_snapshot_files(Views(spark, data_dir).snapshot_files)


def write_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one CSV snapshot of each coin's history in the store layout, then read back and summarize the files."""
    root = get_output_folder(spark)
    write_csv_snapshots(Views(spark, data_dir).history, root, HISTORY_EXPORT_TIME)
    return snapshot_files.summarize_snapshot_files(
        read_csv_run(spark, root, HISTORY_EXPORT_TIME)
    )


def latest_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate overlapping snapshots to the latest row per coin and hour."""
    return Views(spark, data_dir).history


def history_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each coin's history coverage and the number of hours with posts."""
    return history.history_coverage(Views(spark, data_dir).history)


def history_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the gaps in each coin's history."""
    return history.history_gaps(Views(spark, data_dir).history)


def snapshot_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the revisions that later snapshots made to an hour's price, sentiment or mentions."""
    return history.snapshot_revisions(Views(spark, data_dir).snapshot_rows)


def snapshot_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop old superseded rows from the snapshots and return each snapshot's row counts before and after."""
    return jobs.compact_snapshots(
        Views(spark, data_dir).snapshot_rows,
        COMPACTION_CUTOFF,
        get_output_folder(spark),
    )


def history_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the stored CSV snapshots into the history table and return it with each row's merge outcome."""
    views = Views(spark, data_dir)
    path = get_output_folder(spark)
    jobs.initialize_history_table(views.snapshot_rows, path)
    jobs.merge_snapshot_files(views.snapshot_files, path)
    return jobs.history_table(spark, path).read()


def history_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the classifier on each coin's full history from the stored CSV snapshots."""
    return jobs.backtest_history(spark, Views(spark, data_dir).snapshot_files).results


def history_signal_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hours in the stored CSV snapshots with a sentiment-price divergence or a mention burst."""
    files = Views(spark, data_dir).snapshot_files
    return jobs.report_history_signals(
        spark, files, get_output_folder(spark)
    ).flagged_hours
