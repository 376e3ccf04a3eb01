"""Command-line interface for the batch jobs."""

import argparse
import logging
import pkgutil
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from moodtape.defaults import PERSONA_PROMPTS, default_catalog
from moodtape.jobs.backfill import run_backfill
from moodtape.jobs.correction import correct_history
from moodtape.jobs.history import backtest_history, load_history, report_history_signals
from moodtape.jobs.run import RunInputs, RunOptions, run_pipeline
from moodtape.learning.text_models import LearnedClassifier, LearnedJudge
from moodtape.models.classifiers import Classifier, LexiconClassifier, PythonClassifier
from moodtape.models.judges import (
    Judge,
    PythonJudge,
    WordCountJudge,
    collect_panel_prompts,
)
from moodtape.operators.feed import DEFAULT_SITE
from moodtape.operators.snapshot_files import audit_snapshot_files
from moodtape.plans.catalog import discover_queries
from moodtape.session import build_session, session_settings
from moodtape.sources import files
from moodtape.sources.csv_store import read_csv_store, write_csv_snapshots
from moodtape.sources.feed_folder import read_feed_folder
from moodtape.sources.outputs import save_table
from moodtape.sources.snapshot_store import SnapshotStore
from moodtape.sources.tables import Tables
from moodtape.sources.workspace import OUTPUT_DIR_CONFIG_KEY, materialize


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments, run the selected job and print the first rows of its reports."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("moodtape").setLevel(logging.INFO)
    options.job(build_session(), options)


def _build_parser() -> argparse.ArgumentParser:
    input_parser = argparse.ArgumentParser(add_help=False)
    input_parser.add_argument(
        "--tables", required=True, help="folder of the landed Parquet tables"
    )
    model_group = input_parser.add_mutually_exclusive_group()
    model_group.add_argument(
        "--classifier",
        metavar="MODULE:LOADER",
        help="a Python model to use instead of the lexicon",
    )
    model_group.add_argument(
        "--saved-classifier",
        metavar="FOLDER",
        help="a learned model to use instead of the lexicon",
    )
    input_parser.add_argument(
        "--batch-size",
        type=_positive_int,
        help="give the Python model lists of this many texts",
    )

    analysis_parser = argparse.ArgumentParser(add_help=False)
    analysis_parser.add_argument(
        "--coin", nargs="+", help="the coins to cover; all of them by default"
    )
    analysis_parser.add_argument(
        "--horizon",
        type=_positive_int,
        default=1,
        help="how many bars ahead the backtest looks",
    )
    analysis_parser.add_argument(
        "--signals", action="store_true", help="also raise the anomaly flags"
    )

    parser = argparse.ArgumentParser(
        prog="moodtape", description="Relate forum sentiment to coin prices."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")

    run = subparsers.add_parser(
        "run",
        parents=[input_parser, analysis_parser],
        help="score the newest posts and join them to the bars",
    )
    run.add_argument(
        "--from-feed",
        action="store_true",
        help="find posts in feed_lines instead of search_hits",
    )
    run.add_argument(
        "--feed-folder", help="find posts in this folder of JSON-lines files instead"
    )
    run.add_argument(
        "--site",
        default=DEFAULT_SITE,
        help="what goes in front of the feed's permalinks",
    )
    run.add_argument("--subreddit", help="one subreddit to use for every coin")
    run.add_argument(
        "--limit",
        type=_positive_int,
        default=100,
        help="newest posts to keep per search",
    )
    run.add_argument(
        "--market-limit",
        type=_positive_int,
        default=100,
        help="newest bars to keep per coin",
    )
    run.add_argument(
        "--use-personas", action="store_true", help="also put every post to the panel"
    )
    judge_group = run.add_mutually_exclusive_group()
    judge_group.add_argument(
        "--saved-judge",
        metavar="FOLDER",
        help="a learned judge to use instead of the word counter",
    )
    judge_group.add_argument(
        "--judge",
        metavar="MODULE:CONNECT",
        help="a Python judge to use instead of the word counter",
    )
    run.add_argument(
        "--max-in-flight",
        type=_positive_int,
        default=5,
        help="calls to that judge at any one time",
    )
    run.add_argument(
        "--journal",
        metavar="FOLDER",
        help="keep its replies here, so that a restart repeats no call",
    )
    run.add_argument(
        "--reuse-scores",
        metavar="FOLDER",
        help="an earlier run with the same classifier",
    )
    run.add_argument(
        "--backtest",
        action="store_true",
        help="rank the sources of sentiment as predictors",
    )
    run.add_argument("--store", help="Parquet store to append the snapshot to")
    run.add_argument("--csv-store", help="CSV store to add the snapshot to")
    run.set_defaults(job=_run_command)

    backfill = subparsers.add_parser(
        "backfill",
        parents=[input_parser],
        help="build the hourly table from everything landed",
    )
    backfill.set_defaults(job=_backfill_command)

    correct = subparsers.add_parser(
        "correct",
        parents=[input_parser],
        help="add missing and stale hours to a CSV store",
    )
    correct.add_argument("--csv-store", required=True, help="CSV store to mend")
    correct.add_argument(
        "--coin", nargs="+", help="the coins to mend; all of them by default"
    )
    correct.set_defaults(job=_correct_command)

    audit = subparsers.add_parser("audit", help="check every file of a CSV store")
    audit.add_argument("--csv-store", required=True, help="CSV store to check")
    audit.set_defaults(job=_audit_command)

    history = subparsers.add_parser(
        "history",
        parents=[analysis_parser],
        help="backtest the snapshots of earlier runs",
    )
    store_group = history.add_mutually_exclusive_group(required=True)
    store_group.add_argument("--store", help="Parquet store to read")
    store_group.add_argument("--csv-store", help="CSV store to read")
    history.set_defaults(job=_history_command)

    query = subparsers.add_parser(
        "query", help="keep a ready-made query's result and whatever else it saves"
    )
    query.add_argument(
        "name",
        choices=sorted(discover_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    query.add_argument(
        "--tables", required=True, help="folder of the landed Parquet tables"
    )
    query.set_defaults(job=_query_command)

    for subparser in (run, correct):
        subparser.add_argument(
            "--run-time",
            type=datetime.fromisoformat,
            help="ISO time, UTC unless stated; now by default",
        )
        subparser.set_defaults(run_time=datetime.now(UTC).replace(microsecond=0))
    for subparser in (run, backfill, correct, audit, history, query):
        subparser.add_argument(
            "--output", required=True, help="folder for the job's tables"
        )
    return parser


def _positive_int(text: str) -> int:
    if int(text) < 1:
        raise argparse.ArgumentTypeError("must be at least 1")
    return int(text)


def _run_command(spark: SparkSession, options: argparse.Namespace) -> None:
    tables = Tables(spark, options.tables)
    prompts = (
        collect_panel_prompts(tables.personas)
        if tables.has("personas")
        else PERSONA_PROMPTS
    )
    feed_lines = _load_feed_lines(tables, options)
    inputs = RunInputs(
        catalog=_load_catalog(tables),
        candle_responses=tables.candle_responses,
        classifier=_build_classifier(tables, options),
        search_hits=tables.search_hits if feed_lines is None else None,
        feed_lines=feed_lines,
        site=options.site,
        judge=_build_judge(tables, options, prompts) if options.use_personas else None,
        personas=list(prompts),
        earlier_posts=(
            spark.read.parquet(f"{options.reuse_scores}/posts")
            if options.reuse_scores
            else None
        ),
    )
    run_options = RunOptions(
        run_time=options.run_time,
        coins=options.coin,
        subreddit=options.subreddit,
        post_limit=options.limit,
        candle_limit=options.market_limit,
        use_personas=options.use_personas,
        backtest=options.backtest,
        horizon=options.horizon,
        signals=options.signals,
    )
    result = run_pipeline(
        inputs,
        run_options,
        options.output,
        SnapshotStore(spark, options.store) if options.store else None,
    )
    if options.csv_store:
        snapshot_keys = write_csv_snapshots(
            result.hours, options.csv_store, run_options.run_time
        )
        _show_reports(save_table(snapshot_keys, f"{result.folder}/snapshot_keys"))
    _show_reports(result.coin_report, result.backtest, result.signals)


def _backfill_command(spark: SparkSession, options: argparse.Namespace) -> None:
    tables = Tables(spark, options.tables)
    classifier = _build_classifier(tables, options)
    run_backfill(
        _load_catalog(tables),
        tables.candle_responses,
        tables.search_hits,
        classifier,
        options.output,
    )


def _correct_command(spark: SparkSession, options: argparse.Namespace) -> None:
    tables = Tables(spark, options.tables)
    inputs = _load_catalog(tables), tables.candle_responses, tables.search_hits
    result = correct_history(
        *inputs,
        _build_classifier(tables, options),
        options.csv_store,
        options.run_time,
        options.coin,
    )
    _show_reports(save_table(result.keys, f"{options.output}/snapshot_keys"))


def _audit_command(spark: SparkSession, options: argparse.Namespace) -> None:
    audit_df = save_table(
        audit_snapshot_files(read_csv_store(spark, options.csv_store)),
        f"{options.output}/audit",
    )
    audit_df.groupBy("state").count().show()


def _history_command(spark: SparkSession, options: argparse.Namespace) -> None:
    store = options.csv_store or SnapshotStore(spark, options.store)
    if options.signals:
        store = materialize(load_history(spark, store, options.coin))
    results = backtest_history(spark, store, options.coin, options.horizon).results
    _show_reports(save_table(results, f"{options.output}/backtest"))
    if options.signals:
        signals = report_history_signals(spark, store, options.output, options.coin)
        _show_reports(signals.counts, signals.flagged_hours)


def _query_command(spark: SparkSession, options: argparse.Namespace) -> None:
    if files.exists(spark, options.output):
        raise FileExistsError(options.output)
    with session_settings(spark, {OUTPUT_DIR_CONFIG_KEY: f"{options.output}/saved"}):
        result = discover_queries()[options.name](spark, options.tables)
    save_table(result, f"{options.output}/result").show(truncate=40)


def _load_catalog(tables: Tables) -> DataFrame:
    return tables.coins if tables.has("coins") else default_catalog(tables.spark)


def _load_feed_lines(tables: Tables, options: argparse.Namespace) -> DataFrame | None:
    if options.feed_folder:
        return read_feed_folder(tables.spark, options.feed_folder)
    return tables.feed_lines if options.from_feed else None


def _build_classifier(tables: Tables, options: argparse.Namespace) -> Classifier:
    if options.classifier:
        return PythonClassifier(
            pkgutil.resolve_name(options.classifier), options.batch_size
        )
    if options.saved_classifier:
        return LearnedClassifier.load(options.saved_classifier)
    return LexiconClassifier.from_table(tables.lexicon)


def _build_judge(
    tables: Tables, options: argparse.Namespace, prompts: dict[str, str]
) -> Judge:
    if options.judge:
        return PythonJudge(
            pkgutil.resolve_name(options.judge),
            prompts,
            options.max_in_flight,
            journal=options.journal,
        )
    if options.saved_judge:
        return LearnedJudge.load(options.saved_judge)
    return WordCountJudge.from_table(tables.personas)


def _show_reports(*reports: DataFrame | None) -> None:
    for report in reports:
        if report is not None:
            secondary_sort_key = (
                "position" if "position" in report.columns else report.columns[1]
            )
            report.orderBy("coin", secondary_sort_key).show(50, truncate=40)
