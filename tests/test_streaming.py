"""Tests for the streaming jobs on synthetic data, fed one input file at a time with a job restart for each."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from moodtape import schemas
from moodtape.models.classifiers import LexiconClassifier, PythonClassifier
from moodtape.session import session_settings
from moodtape.streaming import runner
from moodtape.streaming.alerts import (
    StreamingHistorySignals,
    StreamingPersonaPanel,
    StreamingTimingClusters,
)
from moodtape.streaming.ingest import StreamingBars, StreamingPosts
from moodtape.streaming.sentiment import (
    StreamingHourlySentiment,
    StreamingMarketSentiment,
)
from tests.comparing import assert_same_rows
from tests.counting import make_counting_classifier
from tests.faults import stop_before_commit
from tests.rows import (
    make_arrow_table,
    time_at,
    make_candle,
    coin,
    collect_column,
    make_feed_line,
    make_hit,
    make_reply,
    make_response,
    make_df,
)

CLASSIFIER = LexiconClassifier({"moon": 1, "dump": -1})


class StreamInputDir:
    """A file stream source directory. Each call to ``land`` adds one Parquet file."""

    def __init__(self, spark, folder, schema):
        self.folder, self.schema = folder, schema
        folder.mkdir()
        self.stream = runner.read_parquet_stream(spark, str(folder), schema)

    def land(self, *rows):
        staging_path = self.folder / ".landing"
        pq.write_table(make_arrow_table(self.schema, rows), staging_path)
        staging_path.rename(self.folder / f"{len(list(self.folder.iterdir()))}.parquet")


@pytest.fixture
def catalog(spark):
    return make_df(spark, schemas.COINS, [coin("vel"), coin("tor")])


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


def process_available_batches(job, *args, stop_at_commit=None):
    """Process all available input and return the output table, optionally simulating a mid-batch crash first."""
    if stop_at_commit:
        with stop_before_commit(stop_at_commit), pytest.raises(
            StreamingQueryException, match="stopped before"
        ):
            job.start(*args).awaitTermination()
    job.start(*args).awaitTermination()
    return job.read()


def test_late_response_inserts_missing_hours_without_overwriting(
    spark, tmp_path, output, catalog
):
    source = StreamInputDir(spark, tmp_path / "inbox", schemas.CANDLE_RESPONSES)
    job = StreamingBars(spark, output)
    source.land(
        make_response(
            1,
            [make_candle(time_at(1), 1), make_candle(time_at(2), 2)],
            fetched_at=time_at(2),
        ),
        make_response(2, "[["),
    )
    process_available_batches(job, source.stream, catalog, stop_at_commit=2)
    source.land(
        make_response(
            3,
            [make_candle(time_at(0), 7), make_candle(time_at(1), 8)],
            fetched_at=time_at(1),
        ),
        make_response(4, [make_candle(time_at(2), 9)]),
    )
    assert collect_column(
        process_available_batches(job, source.stream, catalog), "close", "hour"
    ) == [7, 1, 9]
    assert collect_column(job.rejected.read(), "payload") == ["[["]


def test_edit_reassigns_post_to_new_coin_and_stale_line_is_ignored(
    spark, tmp_path, output, catalog
):
    source = StreamInputDir(spark, tmp_path / "inbox", schemas.FEED_LINES)
    job = StreamingPosts(spark, output)
    source.land(
        make_feed_line(1, "a", "vel", time_at(1)),
        make_feed_line(2, "b", "vel", time_at(1)),
        make_feed_line(3, "", "vel"),
    )
    assert_same_rows(
        process_available_batches(job, source.stream, catalog).select(
            "coin", "post_id"
        ),
        [("vel", "a"), ("vel", "b")],
    )
    source.land(
        make_feed_line(4, "a", "tor", time_at(3)),
        make_feed_line(5, "b", "[removed]", time_at(3)),
    )
    process_available_batches(job, source.stream, catalog, stop_at_commit=2)
    source.land(make_feed_line(6, "b", "vel tor", time_at(2)))
    assert_same_rows(
        process_available_batches(job, source.stream, catalog).select(
            "coin", "post_id"
        ),
        [("tor", "a")],
    )
    assert collect_column(job.rejected.read(), "line_id") == [3]


def test_post_with_updated_timestamp_is_removed_from_previous_hour(
    spark, tmp_path, output, monkeypatch
):
    monkeypatch.setattr(runner, "COMPACT_EVERY", 2)
    source = StreamInputDir(spark, tmp_path / "inbox", schemas.SEARCH_HITS)
    job = StreamingHourlySentiment(spark, output)
    source.land(
        make_hit(5, "a", "moon"), make_hit(6, "b", "moon", created_at=time_at(1))
    )
    assert collect_column(
        process_available_batches(job, source.stream, CLASSIFIER), "mentions"
    ) == [1, 1]
    source.land(
        make_hit(2, "a", "dump", created_at=time_at(30)),
        make_hit(3, "b", "moon", created_at=None),
    )
    process_available_batches(job, source.stream, CLASSIFIER, stop_at_commit=2)
    source.land(make_hit(4, "a", "moon"), make_hit(7, "c", "…", created_at=time_at(30)))
    assert_same_rows(
        process_available_batches(job, source.stream, CLASSIFIER),
        [("vel", time_at(30), -1.0, 2, 2 / 3)],
    )


def test_stream_reprocesses_without_double_counting_after_checkpoint_loss(
    spark, tmp_path, output
):
    source = StreamInputDir(spark, tmp_path / "inbox", schemas.SEARCH_HITS)
    job = StreamingHourlySentiment(spark, output)
    source.land(make_hit(1, "a"))
    process_available_batches(job, source.stream, CLASSIFIER)
    shutil.rmtree(f"{output}/checkpoint")
    source.land(make_hit(2, "b"))
    assert collect_column(
        process_available_batches(job, source.stream, CLASSIFIER), "mentions"
    ) == [2]


def test_running_stream_processes_each_new_file_with_default_state_store(
    spark, tmp_path, output
):
    source = StreamInputDir(spark, tmp_path / "inbox", schemas.SEARCH_HITS)
    job = StreamingHourlySentiment(spark, output)
    provider = (
        "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    )
    with session_settings(
        spark, {"spark.sql.streaming.stateStore.providerClass": provider}
    ):
        query = job.start(source.stream, CLASSIFIER, every="100 milliseconds")
    try:
        for post_count in (1, 2):
            source.land(make_hit(post_count, f"p{post_count}"))
            query.processAllAvailable()
            assert collect_column(job.read(), "mentions") == [post_count]
    finally:
        query.stop()


def test_stream_accepts_python_classifier(spark, tmp_path, output):
    source = StreamInputDir(spark, tmp_path / "inbox", schemas.SEARCH_HITS)
    job = StreamingHourlySentiment(spark, output)
    source.land(make_hit(1, "a"), make_hit(2, "b"))
    classifier = PythonClassifier(lambda: lambda text: ("Positive", 0.75))
    assert_same_rows(
        process_available_batches(job, source.stream, classifier),
        [("vel", time_at(), 1.0, 2, 0.75)],
    )


def test_duplicate_text_is_classified_once_and_state_store_is_rocksdb(
    spark, tmp_path, output, loads, calls
):
    source = StreamInputDir(spark, tmp_path / "inbox", schemas.SEARCH_HITS)
    job = StreamingHourlySentiment(spark, output)
    classifier = make_counting_classifier(loads, calls)
    source.land(
        make_hit(1, "a", "positive"),
        make_hit(2, "a", "superseded"),
        make_hit(3, "a", "positive", coin="tor"),
        make_hit(4, "b", "neutral"),
    )
    process_available_batches(job, source.stream, classifier)
    later_fetch = {"fetched_at": time_at(50)}
    source.land(
        make_hit(5, "a", "positive", **later_fetch),
        make_hit(6, "b", "negative", **later_fetch),
        make_hit(7, "a", "stale", coin="tor"),
    )
    assert collect_column(
        process_available_batches(job, source.stream, classifier),
        "average_sentiment",
        "coin",
    ) == [1.0, 0.0]
    assert calls.value == 3
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
    assert (
        "RocksDBStateStoreProvider" in Path(output, "checkpoint/offsets/0").read_text()
    )


def test_join_handles_either_side_arriving_first(spark, tmp_path, output, catalog):
    responses = StreamInputDir(spark, tmp_path / "responses", schemas.CANDLE_RESPONSES)
    hits = StreamInputDir(spark, tmp_path / "hits", schemas.SEARCH_HITS)

    def run_join(**options):
        job = StreamingMarketSentiment(spark, output)
        return process_available_batches(
            job, responses.stream, hits.stream, catalog, CLASSIFIER, **options
        ).drop("coin", "average_confidence")

    hits.land(make_hit(5, "a", "moon"))
    assert run_join().count() == 0
    responses.land(
        make_response(1, [make_candle(time_at(0), 1), make_candle(time_at(1), 2)])
    )
    assert_same_rows(
        run_join(stop_at_commit=2),
        [(time_at(0), 1.0, 1.0, 1), (time_at(1), 2.0, 0.0, 0)],
    )
    responses.land(make_response(2, [make_candle(time_at(0), 3)]))
    hits.land(make_hit(4, "a", "dump", created_at=time_at(1)))
    assert_same_rows(
        run_join(stop_at_commit=3),
        [(time_at(0), 3.0, 0.0, 0), (time_at(1), 2.0, -1.0, 1)],
    )


def test_third_distinct_post_triggers_alert(spark, tmp_path, output):
    source = StreamInputDir(spark, tmp_path / "inbox", schemas.SEARCH_HITS)
    job = StreamingTimingClusters(spark, output)
    source.land(
        make_hit(1, "b"),
        make_hit(2, "b"),
        make_hit(3, "c"),
        make_hit(4, "far ahead", created_at=time_at(5000)),
    )
    assert process_available_batches(job, source.stream).count() == 0
    source.land(make_hit(5, "d"))
    assert collect_column(
        process_available_batches(job, source.stream, stop_at_commit=1), "post_count"
    ) == [3]
    source.land(make_hit(6, "a"))
    assert_same_rows(
        process_available_batches(job, source.stream),
        [("vel", time_at(), 4, ["a", "b", "c", "d"])],
    )


def test_panel_is_emitted_when_complete_and_updated_by_additional_replies(
    spark, tmp_path, output
):
    source = StreamInputDir(spark, tmp_path / "inbox", schemas.PERSONA_REPLIES)
    job = StreamingPersonaPanel(spark, output)
    source.land(
        make_reply(1, "a", "bull", "positive", time_at(1)),
        make_reply(2, "a", "bear", None, time_at(1)),
    )
    assert process_available_batches(job, source.stream, ["bull", "bear"]).count() == 0
    source.land(make_reply(3, "a", "bear", "negative", time_at(5)))
    assert_same_rows(
        process_available_batches(
            job, source.stream, ["bear", "bull"], stop_at_commit=1
        ),
        [("a", 2, 0.0, time_at(5))],
    )
    source.land(
        make_reply(4, "a", "bear", "positive", time_at(2)),
        make_reply(5, "a", "bull", "neutral", time_at(9)),
    )
    assert_same_rows(
        process_available_batches(job, source.stream, ["bull", "bear"]),
        [("a", 1, -0.5, time_at(2))],
    )


def test_revision_retracts_signals_for_later_hours(spark, tmp_path, output):
    def make_snapshot(hour, mentions, snapshot_hour):
        return {
            "coin": "vel",
            "hour": time_at(hour),
            "snapshot_ts": time_at(snapshot_hour),
            "mentions": mentions,
        }

    source = StreamInputDir(spark, tmp_path / "inbox", schemas.SNAPSHOT_ROWS)
    job = StreamingHistorySignals(spark, output)
    source.land(*(make_snapshot(hour, 1, 50) for hour in range(40)))
    assert process_available_batches(job, source.stream).count() == 0
    source.land(make_snapshot(900, 9, 901), make_snapshot(39, 500, 45))
    assert collect_column(process_available_batches(job, source.stream), "hour") == [
        time_at(900)
    ]
    source.land(make_snapshot(17, 500, 60))
    assert process_available_batches(job, source.stream, stop_at_commit=2).count() == 0
