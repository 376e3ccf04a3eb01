"""Tests for stores and exports: data round-trips, and uncommitted writes are never visible."""

import math
import shutil
from itertools import product
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import unquote, urlparse

import pytest
from pyspark.sql.functions import col, desc, lit, xxhash64

from moodtape import schemas
from moodtape.jobs.history import load_history
from moodtape.operators.snapshot_files import audit_snapshot_files, read_snapshots
from moodtape.sources import workspace
from moodtape.sources.csv_store import read_csv_store, write_csv_snapshots
from moodtape.sources.exports import export_posts, read_export
from moodtape.sources.keyed_table import KeyedTable
from moodtape.sources.snapshot_store import SnapshotStore
from moodtape.sources.tables import Tables, collect_config_rows
from tests.comparing import assert_same_rows
from tests.faults import SimulatedCrash, stop_before_commit
from tests.rows import time_at, collect_column, make_hourly_snapshots_df, make_df

ENTRY_SCHEMA = schemas.build_schema(hour=schemas.TIMESTAMP, value=schemas.INT)


def entries(spark, **values):
    return make_df(
        spark,
        ENTRY_SCHEMA,
        [(time_at(24 * "abc".index(day)), value) for day, value in values.items()],
    )


def read_stored_files(folder):
    return {
        path: path.read_bytes() for path in Path(folder).rglob("*") if path.is_file()
    }


@pytest.mark.parametrize("time_key", [None, "hour"])
def test_keyed_table_inserts_updates_deletes_and_compacts(spark, tmp_path, time_key):
    table = KeyedTable(spark, str(tmp_path), ENTRY_SCHEMA, ["hour"], time_key=time_key)
    assert table.read().count() == 0
    table.replace(entries(spark, a=1, b=2))
    table.upsert(
        entries(spark, a=None, b=20, c=3), "load-1", delete_where=col("value").isNull()
    )
    table.upsert(entries(spark, b=99), "load-1")
    assert_same_rows(table.read(), entries(spark, b=20, c=3))
    assert_same_rows(
        table.read(only=entries(spark, a=0, c=0).select("hour")), entries(spark, c=3)
    )

    files_before = read_stored_files(tmp_path)
    table.compact()
    assert_same_rows(table.read(), entries(spark, b=20, c=3))
    assert len({Path(name).parent for name in table.read().inputFiles()}) == 1
    assert table.has("load-1")
    assert files_before.items() <= read_stored_files(tmp_path).items()


def test_keyed_table_works_after_superseded_paths_are_deleted(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ENTRY_SCHEMA, ["hour"])
    table.upsert(entries(spark, a=1))
    table.upsert(entries(spark, b=2))
    table.compact()
    superseded = list(map(Path, table.superseded_paths()))
    assert len(superseded) == 4
    for path in superseded:
        (shutil.rmtree if path.is_dir() else Path.unlink)(path)
    table.upsert(entries(spark, a=3))
    assert_same_rows(table.read(), entries(spark, a=3, b=2))


def test_reads_and_compaction_skip_unrelated_day_partitions(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ENTRY_SCHEMA, ["hour"], time_key="hour")

    def get_input_files(**days):
        return set(table.read(only=entries(spark, **days).select("hour")).inputFiles())

    table.upsert(entries(spark, a=1, b=1))
    unchanged_files = get_input_files(a=0)
    table.upsert(entries(spark, b=2, c=2))
    table.upsert(entries(spark, b=None), delete_where=lit(True))
    table.upsert(entries(spark, c=3))
    table.compact_changed()
    assert_same_rows(table.read(), entries(spark, a=1, c=3))
    assert get_input_files(a=0) == unchanged_files and unchanged_files.isdisjoint(
        get_input_files(b=0, c=0)
    )
    assert collect_column(spark.read.parquet(*get_input_files(b=0, c=0)), "value") == [
        3
    ]


def test_small_deltas_are_compacted_without_rewriting_large_table(spark, tmp_path):
    base_df = spark.range(50_000).select("id", xxhash64("id").alias("value"))
    table = KeyedTable(spark, str(tmp_path), base_df.schema, ["id"])
    table.replace(base_df)
    base_files = set(table.read().inputFiles())
    for value in (1, 2):
        table.upsert(
            spark.range(300).withColumn("value", lit(value)),
            delete_where=col("id") == 7,
        )
    table.compact_changed(2)
    assert (
        spark.read.parquet(*set(table.read().inputFiles()) - base_files).count() == 300
    )
    assert (table.read().count(), table.read().filter("value = 2").count()) == (
        49_999,
        299,
    )


def test_precedence_overrides_write_order(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), ENTRY_SCHEMA, ["hour"], precedence=[desc("value")]
    )
    table.upsert(entries(spark, a=5, b=1))
    table.upsert(entries(spark, a=4, b=2))
    assert_same_rows(table.read(), entries(spark, a=5, b=2))


def test_crash_before_commit_leaves_table_unchanged(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ENTRY_SCHEMA, ["hour"])
    table.replace(entries(spark, a=1))
    with stop_before_commit(), pytest.raises(SimulatedCrash):
        table.upsert(entries(spark, a=2), "load-1")
    assert_same_rows(table.read(), entries(spark, a=1))
    table.upsert(entries(spark, a=2), "load-1")
    assert_same_rows(table.read(), entries(spark, a=2))


def test_snapshot_store_append_is_idempotent_per_coin_and_run(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path))
    store.append(
        make_hourly_snapshots_df(spark, "007", close=[1]), time_at(11), ["007"]
    )
    initial_files = read_stored_files(tmp_path)
    two_coins_df = make_hourly_snapshots_df(spark, "007", close=[2]).union(
        make_hourly_snapshots_df(spark, "", close=[3])
    )
    for _ in range(2):
        store.append(two_coins_df, time_at(11))
    store.append(two_coins_df, time_at(12))

    expected = [
        ("007", time_at(11), 1.0),
        ("", time_at(11), 3.0),
        ("007", time_at(12), 2.0),
        ("", time_at(12), 3.0),
    ]
    assert_same_rows(store.load().select("coin", "snapshot_ts", "close"), expected)
    assert collect_column(store.load(["007"], time_at(12)), "close") == [2.0]
    assert sorted(path.name for path in (tmp_path / "coin=007").iterdir()) == [
        "dt=2025-12-01",
        "dt=2025-12-02",
    ]
    assert initial_files.items() <= read_stored_files(tmp_path).items()


def test_load_prunes_files_by_coin_and_run_and_reads_history_from_archives(
    spark, tmp_path
):
    store = SnapshotStore(spark, str(tmp_path))
    coins = ["vel", "a+b *}/é"]

    def append_snapshots(hour):
        store.append(
            make_hourly_snapshots_df(spark, coins[0], close=[hour]).union(
                make_hourly_snapshots_df(spark, coins[1], close=[hour])
            ),
            time_at(hour),
        )

    for hour in (0, 1, 24):
        append_snapshots(hour)
    keys = dict(store.keys(time_at(1)).collect())
    for name in coins:
        (input_file,) = store.load([name, "absent"], time_at(1)).inputFiles()
        assert Path(unquote(urlparse(input_file).path)) == tmp_path / keys[name]

    store.archive(before=time_at(24))
    assert sum("dt=" in name for name in store.load().inputFiles()) == 2
    assert sorted(collect_column(store.load(coins[1:]), "close")) == [0, 1, 24]
    append_snapshots(2)
    assert sorted(collect_column(store.load(["vel"]), "close")) == [0, 1, 2, 24]


def test_csv_snapshots_round_trip_and_leave_other_runs_untouched(spark, tmp_path):
    root = str(tmp_path / "a store 100%")
    snapshots_df = make_hourly_snapshots_df(
        spark,
        "ünï 50%",
        close=[1e-9, 1.2345678901234567e22, None],
        close_time=[time_at(seconds=-0.001)] * 3,
        mentions=[0, 2**60, None],
    )
    keys_df = write_csv_snapshots(
        make_hourly_snapshots_df(spark, "ünï 50%", close=[5]), root, time_at(999)
    )
    assert_same_rows(
        keys_df,
        [("ünï 50%", "sentiment/ünï 50%/dt=2026-01-12/ünï 50%_20260112T030000Z.csv")],
    )
    files_before = read_stored_files(root)
    for _ in range(2):
        write_csv_snapshots(snapshots_df, root, time_at(1000))

    assert_same_rows(load_history(spark, root), snapshots_df)
    assert files_before.items() < read_stored_files(root).items()
    assert collect_column(read_csv_store(spark, root), "object_key", "object_key") == [
        "sentiment/ünï 50%/dt=2026-01-12/ünï 50%_20260112T030000Z.csv",
        "sentiment/ünï 50%/dt=2026-01-12/ünï 50%_20260112T040000Z.csv",
    ]


@pytest.mark.parametrize(("name", "text"), [("../outside", "0"), ("vel", "a,b")])
def test_csv_store_rejects_data_that_cannot_round_trip(spark, tmp_path, name, text):
    with pytest.raises(Exception, match="Not a usable key|cannot hold"):
        write_csv_snapshots(
            make_hourly_snapshots_df(spark, name, ignore=[text]),
            str(tmp_path),
            time_at(),
        )
    assert not read_stored_files(tmp_path)


def test_csv_store_reports_all_invalid_coins_before_writing(spark, tmp_path):
    snapshots_df = make_hourly_snapshots_df(spark, "a:b", ignore=["0"]).union(
        make_hourly_snapshots_df(spark, "fine", ignore=["0"])
    )
    with pytest.raises(ValueError, match=r"(?s)2 coins.*'a:b'.*'vel'"):
        write_csv_snapshots(
            snapshots_df.union(make_hourly_snapshots_df(spark, ignore=["\n"])),
            str(tmp_path),
            time_at(),
        )
    assert not read_stored_files(tmp_path)


def test_folder_audit_includes_empty_files(spark, tmp_path):
    file_contents = {
        "sentiment/vel/dt=1/empty.csv": "",
        "sentiment/vel/head.csv": "hour",
        "stray": "",
        "_SUCCESS": "",
    }
    for key, body in file_contents.items():
        (tmp_path / key).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / key).write_text(body)
    audit_df = audit_snapshot_files(read_csv_store(spark, str(tmp_path)))
    assert_same_rows(
        audit_df.select("object_key", "state"),
        zip(file_contents, ["empty", "no_rows", "foreign"]),
    )


def test_csv_folder_matches_snapshot_files_table(spark, tmp_path, small_data):
    files_df = Tables(spark, small_data).snapshot_files
    for key, body in files_df.collect():
        (tmp_path / key).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / key).write_bytes(body.encode())
    assert_same_rows(
        read_snapshots(read_csv_store(spark, str(tmp_path))), read_snapshots(files_df)
    )


@pytest.mark.parametrize("folder", [".", "missing"])
def test_empty_or_missing_store_has_the_full_schema(spark, tmp_path, folder):
    for store in (str(tmp_path / folder), SnapshotStore(spark, str(tmp_path / folder))):
        history_df = load_history(spark, store)
        assert (history_df.count(), history_df.columns) == (
            0,
            schemas.SNAPSHOT_ROWS.names,
        )


def test_exported_text_round_trips(spark, tmp_path):
    # Synthetic edge cases, each of which breaks some CSV dialect.
    texts = ["a\r\nb", "\r", "\n", " x ", " ", "\t", "", None, '"', '""', '"a" ']
    texts += ["\\", 'a\\"b', "\\N", "a,b", "#", "\ufeff🚀", "x\0y", 'x\0y"']
    texts += map("".join, product('a, "\\\r\n\0\uffff', repeat=3))
    rows = [
        ("1e3" if i % 2 else "a/b", text, time_at(seconds=i / 7), math.pi, text)
        for i, text in enumerate(texts)
    ]
    posts_df = make_df(
        spark,
        "coin string, title string, created_at timestamp, confidence double, text string",
        rows,
    )
    export_posts(posts_df, str(tmp_path / "posts"))
    assert_same_rows(
        read_export(spark, str(tmp_path / "posts"), posts_df.schema), posts_df
    )


def test_config_table_over_row_limit_is_rejected(spark):
    with pytest.raises(ValueError, match="more than 3 rows"):
        collect_config_rows(spark.range(4), 3, "The lexicon")


def make_fake_cluster_session(conf):
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_cluster_requires_shared_checkpoint_dir():
    assert (
        workspace.get_shared_folder(
            make_fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(make_fake_cluster_session({}))


def test_materialized_table_is_deleted_on_context_exit(spark):
    with workspace.materialized(spark.range(3)) as df:
        data_file = Path(df.inputFiles()[0].removeprefix("file:"))
        assert data_file.exists()
    assert not data_file.exists()
