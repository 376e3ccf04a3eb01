"""Pipeline that builds an hourly price and sentiment table for every coin from ingested candles and posts."""

import logging
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lower

from moodtape.defaults import PERSONA_KEYS
from moodtape.functions.times import as_utc, format_run_timestamp
from moodtape.jobs.quarantine import quarantine_feed_lines, quarantine_responses
from moodtape.jobs.scoring import score_and_store
from moodtape.models.classifiers import Classifier
from moodtape.models.judges import Judge
from moodtape.operators.backtest import validate_horizon, backtest_sources, rank_sources
from moodtape.operators.candles import hourly_bars, latest_bars
from moodtape.operators.feed import DEFAULT_SITE, parse_posts
from moodtape.operators.hourly import (
    hourly_personas,
    hourly_sentiment,
    market_sentiment,
)
from moodtape.operators.posts import POST_COLUMNS, collect_searched_posts
from moodtape.operators.scoring import make_caching_classifier
from moodtape.operators.search import collect_feed_posts, search_plan, select_coins
from moodtape.operators.signals import flag_signals, signal_report
from moodtape.operators.timing import coordinated_timing
from moodtape.sources.exports import export_hours, export_posts
from moodtape.sources.outputs import RowCounter, save_table
from moodtape.sources.snapshot_store import SnapshotStore

logger = logging.getLogger(__name__)

HOURS_EXPORT = "hours_csv"
POSTS_EXPORT = "posts_csv"


@dataclass(frozen=True)
class RunInputs:
    """Input tables and models for a pipeline run. Posts come from either ``search_hits`` or ``feed_lines``.

    ``earlier_posts`` holds the scored posts of a previous run with the same classifier and serves as a score cache.
    """

    catalog: DataFrame
    candle_responses: DataFrame
    classifier: Classifier
    search_hits: DataFrame | None = None
    feed_lines: DataFrame | None = None
    site: str = DEFAULT_SITE
    judge: Judge | None = None
    personas: Sequence[str] = PERSONA_KEYS
    earlier_posts: DataFrame | None = None

    def __post_init__(self) -> None:
        if (self.search_hits is None) == (self.feed_lines is None):
            raise ValueError("Give exactly one of search_hits and feed_lines.")


@dataclass(frozen=True)
class RunOptions:
    """Run configuration. Only rows ingested by ``run_time`` are read; a limit of ``None`` means unlimited."""

    run_time: datetime
    coins: Sequence[str] | None = None
    subreddit: str | None = None
    post_limit: int | None = 100
    candle_limit: int | None = 100
    use_personas: bool = False
    backtest: bool = False
    horizon: int = 1
    signals: bool = False
    export_csv: bool = True

    def __post_init__(self) -> None:
        validate_horizon(self.horizon)
        if any(
            limit is not None and limit < 1
            for limit in (self.post_limit, self.candle_limit)
        ):
            raise ValueError("post_limit and candle_limit must be at least 1")


@dataclass(frozen=True)
class RunResult:
    """Output tables of a run. ``coin_report`` has a row for every requested coin, even those with no data."""

    folder: str
    hours: DataFrame
    posts: DataFrame
    coin_report: DataFrame
    backtest: DataFrame | None
    signals: DataFrame | None


def run_pipeline(
    inputs: RunInputs,
    options: RunOptions,
    output: str,
    store: SnapshotStore | None = None,
) -> RunResult:
    """Run the pipeline for all requested coins, writing to a new run directory under ``output``.

    Posts are scored once and persisted, and all downstream outputs read that table. The snapshot is
    appended to ``store`` last, so any run recorded in the store has finished writing its other outputs.
    """
    if options.use_personas and inputs.judge is None:
        raise ValueError("use_personas needs a judge.")
    catalog = select_coins(inputs.catalog, options.coins)
    run_dir = (
        f"{output}/{format_run_timestamp(options.run_time)}-{uuid.uuid4().hex[:12]}"
    )

    if inputs.search_hits is not None:
        unscored_posts = _load_search_posts(inputs, options, catalog)
    else:
        unscored_posts = _load_feed_posts(inputs, options, catalog, run_dir)
    judge = inputs.judge if options.use_personas else None
    cached_posts = inputs.earlier_posts
    classifier = (
        inputs.classifier
        if cached_posts is None
        else make_caching_classifier(inputs.classifier, cached_posts)
    )
    posts = score_and_store(
        unscored_posts, f"{run_dir}/posts", classifier, judge, inputs.personas
    ).posts
    bars = _load_bars(inputs, options, catalog, run_dir)
    hours = save_table(
        market_sentiment(bars, hourly_sentiment(posts)), f"{run_dir}/hours"
    )

    if options.export_csv:
        export_hours(hours, f"{run_dir}/{HOURS_EXPORT}")
        if options.use_personas:
            export_posts(posts, f"{run_dir}/{POSTS_EXPORT}")
    backtest = (
        save_table(_run_backtest(hours, posts, inputs, options), f"{run_dir}/backtest")
        if options.backtest
        else None
    )
    signals = None
    if options.signals:
        signals = save_table(
            signal_report(flag_signals(hours), coordinated_timing(posts)),
            f"{run_dir}/signals",
        )
    coin_report = _write_coin_report(catalog, hours, signals, f"{run_dir}/coin_report")

    if store is not None:
        store.archive(before=options.run_time)
        store.append(hours, options.run_time, options.coins)
    logger.info("The run at %s is in %s", as_utc(options.run_time), run_dir)
    return RunResult(run_dir, hours, posts, coin_report, backtest, signals)


def run_schedule(
    inputs: RunInputs, runs: Iterable[RunOptions], output: str, store: SnapshotStore
) -> list[RunResult]:
    """Execute ``runs`` in order, skipping those already in the store. Call it again to resume after an interruption.

    Consecutive runs share most of their posts, so each reuses the previous run's scores.
    """
    results = []
    for run in runs:
        if not store.has_run(run.run_time, run.coins):
            results.append(run_pipeline(inputs, run, output, store))
            inputs = replace(inputs, earlier_posts=results[-1].posts)
    return results


def _load_search_posts(
    inputs: RunInputs, options: RunOptions, catalog: DataFrame
) -> DataFrame:
    hits = inputs.search_hits
    if options.coins is not None:
        hits = hits.filter(col("coin").isin(list(options.coins)))
    if options.subreddit:
        hits = hits.filter(lower("subreddit") == options.subreddit.lower())
    return collect_searched_posts(
        hits, catalog, options.run_time, options.post_limit
    ).select(*POST_COLUMNS)


def _load_feed_posts(
    inputs: RunInputs, options: RunOptions, catalog: DataFrame, run_dir: str
) -> DataFrame:
    lines = inputs.feed_lines.filter(col("received_at") <= as_utc(options.run_time))
    quarantine_feed_lines(lines, run_dir)
    plan = search_plan(catalog, subreddit=options.subreddit)
    posts = collect_feed_posts(
        parse_posts(lines, inputs.site), plan, options.run_time, options.post_limit
    )
    return posts.select(*POST_COLUMNS)


def _load_bars(
    inputs: RunInputs, options: RunOptions, catalog: DataFrame, run_dir: str
) -> DataFrame:
    responses = inputs.candle_responses.filter(
        col("fetched_at") <= as_utc(options.run_time)
    )
    if options.coins is not None:
        # Collects one pair per requested coin. Literals allow predicate pushdown, so other pairs are never parsed.
        responses = responses.filter(
            col("pair").isin([row.binance_pair for row in catalog.collect()])
        )
    quarantine_responses(responses, run_dir)
    return latest_bars(hourly_bars(responses, catalog), options.candle_limit)


def _run_backtest(
    hours: DataFrame, posts: DataFrame, inputs: RunInputs, options: RunOptions
) -> DataFrame:
    persona_hours = (
        hourly_personas(posts, inputs.personas) if options.use_personas else None
    )
    return rank_sources(
        backtest_sources(
            hours, persona_hours, options.horizon, personas=inputs.personas
        )
    )


def _write_coin_report(
    catalog: DataFrame, hours: DataFrame, signals: DataFrame | None, path: str
) -> DataFrame:
    """Write per-coin row counts, plus divergence hour, burst hour and cluster counts if ``signals`` is given."""
    report = catalog.select("coin").join(
        hours.groupBy("coin").agg(count("*").alias("rows_written")), "coin", "left"
    )
    missing_conditions = {"bars": col("rows_written") == 0}
    if signals is not None:
        column_by_kind = {
            "divergence": "divergence_hours",
            "burst": "burst_hours",
            "cluster": "clusters",
        }
        counts = [
            count_if(col("kind") == kind).alias(name)
            for kind, name in column_by_kind.items()
        ]
        report = report.join(signals.groupBy("coin").agg(*counts), "coin", "left")
        missing_conditions["clusters"] = col("clusters") == 0
    counter = RowCounter(missing_conditions)
    saved_report = save_table(counter.watch(report.fillna(0)), path)
    for metric, coin_count in counter.counts.items():
        logger.info(
            "%d of %d coins have no %s; every coin's numbers are in %s",
            coin_count,
            counter.total,
            metric,
            path,
        )
    return saved_report
