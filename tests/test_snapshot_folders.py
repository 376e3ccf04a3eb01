"""Test that the snapshot store writes one file per coin and bounds task counts. All coins and prices are synthetic."""

import os
from datetime import UTC, datetime

from pyspark import TaskContext

from moodtape import schemas
from moodtape.session import get_shuffle_partitions
from moodtape.sources import files
from moodtape.sources.coin_folders import write_coin_files
from moodtape.sources.snapshot_store import SnapshotStore
from tests.comparing import assert_same_rows
from tests.observing import get_max_stage_tasks, unmounted
from tests.rows import time_at, make_hourly_snapshots_df, make_df


def make_one_snapshot_per_coin(spark, coins):
    rows = [
        {"coin": coin, "hour": time_at(), "snapshot_ts": time_at(1), "close": i}
        for i, coin in enumerate(coins)
    ]
    return make_df(spark, schemas.SNAPSHOT_ROWS, rows)


def test_writes_one_file_per_coin_and_loads_with_bounded_task_count(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path))
    snapshots_df = make_one_snapshot_per_coin(spark, [f"c{i}" for i in range(300)])
    store.append(snapshots_df, time_at(1))
    assert get_max_stage_tasks(
        spark, lambda: store.load().collect()
    ) <= get_shuffle_partitions(spark)
    assert len(list(tmp_path.glob("coin=*/dt=2025-12-01/run=*/*"))) == 300
    assert_same_rows(store.load(), snapshots_df)


def test_coin_folder_names_match_spark_partition_escaping(spark, tmp_path):
    coins = ["", "é🚀", "..", *(f"a{chr(code)}" for code in range(1, 128))]
    store_dir = tmp_path / "a store%20"
    store = SnapshotStore(spark, f"file://{store_dir}")
    snapshots_df = make_one_snapshot_per_coin(spark, coins)
    store.append(snapshots_df, time_at(1))
    expected = {files.partition_folder_name(spark, "coin", coin) for coin in coins}
    assert {path.name for path in store_dir.iterdir()} == expected | {"_commits"}
    assert_same_rows(store.load(), snapshots_df)


def test_long_series_round_trips_on_local_and_remote_file_systems(spark, tmp_path):
    snapshots_df = make_hourly_snapshots_df(
        spark,
        close=range(25_000),
        open_time=[datetime(2025, 1, 1, 0, 0, 0, 1, UTC), None] * 12_500,
    )
    with unmounted(spark, tmp_path) as remote_root:
        for path in (f"{tmp_path}/near", f"{remote_root}/far"):
            store = SnapshotStore(spark, path)
            store.append(snapshots_df, time_at(1000))
            assert len(store.load().inputFiles()) == 1
            assert_same_rows(store.load(), snapshots_df)


def test_task_retry_after_partial_write_writes_each_row_exactly_once(spark, tmp_path):
    def write_batches(file, batches):
        for batch in batches:
            file.write(b"".join(batch["line"].to_pylist()))
            if (
                TaskContext.get().attemptNumber() == 0
                and batch["line"][0].as_py() == b"2"
            ):
                file.flush()
                os._exit(1)

    lines_df = make_df(
        spark, "coin string, line binary", [("b", b"3"), ("a", b"1"), ("b", b"2")]
    ).coalesce(1)
    write_coin_files(lines_df, tmp_path, ["line"], write_batches, ".txt", ["line"])
    assert [path.read_bytes() for path in sorted(tmp_path.glob("*/[!.]*"))] == [
        b"1",
        b"23",
    ]
