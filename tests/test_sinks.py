from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import Row
from pyspark.sql import functions as F

from tests.comparison import collect_sorted_rows
from tidemill.folders import Folder
from tidemill.sinks import database
from tidemill.sinks.facts import FactColumns, FactStore
from tidemill.sinks.row_writer import JsonFolderWriter
from tidemill.sinks.tables import (
    AppendTable,
    KeyedTable,
    SnapshotTable,
    add_up,
    read_keyed,
    read_published,
)
from tidemill.sources.tables import create_small_dataframe


def ids(spark, *values: int):
    return create_small_dataframe(spark, zip(values), "id bigint")


def list_entry_names(folder: str) -> list[str]:
    return sorted(entry.name for entry in Path(folder).iterdir())


def test_append_is_atomic_and_idempotent(spark, output):
    table = AppendTable(spark, output, "id bigint")
    with pytest.raises(PySparkException):
        table.append(
            spark.range(3, numPartitions=1).filter(
                F.assert_true(F.col("id") < 2).isNull()
            ),
            0,
        )
    assert table.read().isEmpty() and list_entry_names(output) == []
    assert table.append(ids(spark, 1), 0) and not table.append(ids(spark, 2), 0)
    assert collect_sorted_rows(table.read()) == [(1,)]


def test_snapshot_table_expires_only_its_own_old_versions(spark, output):
    SnapshotTable(spark, output, "id bigint").publish(ids(spark, 0))
    table = SnapshotTable(spark, output, "id bigint", keep=1)
    for version in (1, 2):
        table.publish(ids(spark, version))
    assert not table.publish(ids(spark, 9), version=1)
    assert list_entry_names(output) == ["version=0", "version=2"]
    assert collect_sorted_rows(read_published(spark, output)) == [(2,)]


@pytest.mark.parametrize(
    ("keep_changes", "batches_left"), [(False, [2, 3, 4]), (True, [0, 1, 2, 3, 4])]
)
def test_compaction_applies_each_change_exactly_once(
    spark, output, keep_changes, batches_left
):
    schema = "name string, amount bigint"
    table = KeyedTable(
        spark,
        output,
        schema,
        ["name"],
        add_up,
        compact_every=2,
        keep_changes=keep_changes,
    )
    for batch_id in [0, 1, 1, 2, 3, 0, 4, 4]:
        table.upsert(
            create_small_dataframe(spark, [("all", 10**batch_id), (None, 1)], schema),
            batch_id,
        )
    assert collect_sorted_rows(read_keyed(spark, output, ["name"], add_up)) == [
        (None, 5),
        ("all", 11111),
    ]
    assert table.changes.batches() == batches_left


def test_small_upserts_do_not_rewrite_large_table(spark, output):
    table = KeyedTable(spark, output, "id bigint", ["id"], compact_every=1)
    for changes_df in (spark.range(100_000), ids(spark, -1), ids(spark, 0)):
        table.upsert(changes_df)
    assert (
        list_entry_names(f"{output}/compacted") == ["version=0"]
        and table.read().count() == 100_001
    )


def test_reading_missing_table_raises(spark, output):
    with pytest.raises(FileNotFoundError):
        read_published(spark, output)
    with pytest.raises(FileNotFoundError):
        read_keyed(spark, output, ["id"])


def facts(spark, *days: int):
    return create_small_dataframe(
        spark,
        [(day, datetime(2024, 3, day)) for day in days],
        "id bigint, at timestamp_ntz",
    )


@pytest.fixture
def store(spark, output) -> FactStore:
    return FactStore(spark, output, facts(spark).schema, FactColumns("id", "at", "day"))


def test_fact_batch_reads_only_affected_date_partitions(spark, store, output):
    store.add(facts(spark, 1, 2), 0)
    (unaffected_file,) = Path(output).glob("day=2024-03-01/*/*.parquet")
    unaffected_file.write_text(
        "deliberately corrupted for the test, so that reading it would fail"
    )
    store.add(facts(spark, 2, 3, 3), 1)
    assert collect_sorted_rows(store.added_by(1), "id", "day") == [
        (3, date(2024, 3, 3))
    ]


@pytest.mark.parametrize("repeated", [True, False], ids=["repeated", "recovered"])
def test_interrupted_fact_batch_completes_on_retry_or_recovery(
    spark, store, monkeypatch, repeated
):
    original_move = Folder.move_to

    def fail_at_second_date(folder: Folder, target: Folder) -> None:
        if "2024-03-02" in target.path:
            raise OSError("made-up outage")
        original_move(folder, target)

    with monkeypatch.context() as patched, pytest.raises(OSError, match="outage"):
        patched.setattr(Folder, "move_to", fail_at_second_date)
        store.add(facts(spark, 1, 2, 3), 0)
    if repeated:
        store.add(facts(spark, 1, 2, 3), 0)
    else:
        store.recover()
    assert collect_sorted_rows(store.read_numbered(), "id", "batch") == [
        (1, 0),
        (2, 0),
        (3, 0),
    ]


def test_database_table_reads_only_committed_attempt(spark, monkeypatch):
    table = database.DatabaseTable(spark, "table:attempts")
    original_insert = database._insert

    def fail_at_commit(df, location: str) -> None:
        if location.endswith("_commits"):
            raise OSError("made-up outage")
        original_insert(df, location)

    with monkeypatch.context() as patched, pytest.raises(OSError, match="outage"):
        patched.setattr(database, "_insert", fail_at_commit)
        table.append(ids(spark, 7), 0)
    assert table.append(ids(spark, 1, 2), 0) and not table.append(ids(spark, 3), 0)
    assert collect_sorted_rows(table.read("id")) == [(1,), (2,)]


def test_commits_location_keeps_connection_options_and_drops_partition_options():
    # The address and user are dummy values.
    location = "jdbc:mysql://db.example/cars#scores&user=ann&numPartitions=8"
    assert (
        database.commits_location(location)
        == "jdbc:mysql://db.example/cars#scores_commits&user=ann"
    )


def test_row_writer_commits_once_and_only_on_clean_close(spark, output):
    writer = JsonFolderWriter(output)
    schema = ids(spark).schema
    assert writer.open(0, 0)
    writer.process(Row(id=7))
    with pytest.raises(OSError, match="outage"):
        writer.close(OSError("made-up outage"))
    assert list_entry_names(output) == []

    assert writer.open(0, 0)
    writer.process(Row(id=1))
    assert writer.read(spark, schema).isEmpty()
    writer.close(None)
    assert not writer.open(0, 0)
    writer.close(None)
    assert collect_sorted_rows(writer.read(spark, schema)) == [(1,)]


def test_row_writer_resolves_path_against_hadoop_default_filesystem(spark, tmp_path):
    hadoop_conf = spark._jsc.hadoopConfiguration()
    original_fs = hadoop_conf.get("fs.defaultFS")
    hadoop_conf.set("fs.viewfs.mounttable.made-up.link./shared", tmp_path.as_uri())
    hadoop_conf.set("fs.defaultFS", "viewfs://made-up")
    try:
        assert JsonFolderWriter("/shared/x").uri == "viewfs://made-up/shared/x"
    finally:
        hadoop_conf.set("fs.defaultFS", original_fs)
