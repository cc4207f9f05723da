"""Tests for warehouse commits, upserts and scratch storage."""

from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from shelfline import Warehouse
from shelfline.scratch import materialize, get_shared_dir
from shelfline.sources import warehouse as warehouse_module
from shelfline.sources.warehouse import Append, ConcurrentWriteError, Replace, Upsert


def make_df(spark, *rows):
    return spark.createDataFrame(rows, "key bigint, value string")


def read_stored_rows(spark, target, table_name="table"):
    return sorted(
        map(tuple, Warehouse(spark, target).read(table_name).collect()), key=str
    )


def test_upsert_replaces_all_rows_for_a_key_across_compaction(
    spark, target, monkeypatch
):
    monkeypatch.setattr(warehouse_module, "MAX_PATCHES", 2)
    warehouse = Warehouse(spark, target)
    warehouse.commit(
        {"table": Append(make_df(spark, (1, "a"), (1, "b"), (2, "c"), (None, "d")))}
    )
    steps = [
        ([(1, "e"), (None, "f")], [(1, "e"), (2, "c"), (None, "f")]),
        ([(None, "g"), (None, "h")], [(1, "e"), (2, "c"), (None, "g"), (None, "h")]),
        ([(3, "i"), (None, "j")], [(1, "e"), (2, "c"), (3, "i"), (None, "j")]),
    ]
    for rows, expected in steps:
        warehouse.commit({"table": Upsert(make_df(spark, *rows), ["key"])})
        assert read_stored_rows(spark, target) == expected
    assert len(warehouse.tables["table"].patches) == 1


def test_appends_limit_folder_count_and_lookups_push_down_filters(
    spark, target, monkeypatch, capsys
):
    monkeypatch.setattr(warehouse_module, "MAX_FOLDERS", 4)
    warehouse = Warehouse(spark, target)
    for key in range(7):
        warehouse.commit({"table": Append(make_df(spark, (key, "a")), order=["key"])})
    assert len(warehouse.tables["table"].folders) == 4
    assert read_stored_rows(spark, target) == [(key, "a") for key in range(7)]
    matched_df = warehouse.read_touched(
        "table", make_df(spark, (2, "b"), (4, "b")), ["key"]
    )
    matched_df.explain("formatted")
    assert (
        "GreaterThanOrEqual(key,2), LessThanOrEqual(key,4)" in capsys.readouterr().out
    )
    assert sorted(matched_df.collect()) == [(2, "a"), (4, "a")]


def test_failed_write_commits_no_tables_or_notes(spark, target):
    warehouse = Warehouse(spark, target)
    warehouse.commit({"table": Replace(make_df(spark, (1, "old")))})
    failing_df = spark.range(1).select(
        F.raise_error("cannot be written").cast("int").alias("value")
    )
    with pytest.raises(Exception, match="cannot be written"):
        changes = {
            "table": Replace(make_df(spark, (1, "new"))),
            "other": Replace(failing_df),
        }
        warehouse.commit(changes, {"done": True})
    assert read_stored_rows(spark, target) == [(1, "old")]
    assert Warehouse(spark, target).notes == {}


def test_reader_keeps_its_snapshot_and_stale_commit_is_rejected(spark, target):
    Warehouse(spark, target).commit({"table": Replace(make_df(spark, (1, "old")))})
    stale_warehouse = Warehouse(spark, target)
    Warehouse(spark, target).commit({"table": Replace(make_df(spark, (1, "new")))})
    assert stale_warehouse.read("table").collect() == [(1, "old")]
    with pytest.raises(ConcurrentWriteError):
        stale_warehouse.commit({"table": Append(make_df(spark, (2, "lost")))})
    assert read_stored_rows(spark, target) == [(1, "new")]


def test_materialize_writes_to_session_shared_dir(spark):
    shared_dir = Path(get_shared_dir(spark).removeprefix("file:"))
    (file_uri,) = materialize(spark.range(1).coalesce(1)).inputFiles()
    assert Path(file_uri.removeprefix("file://")).is_relative_to(shared_dir)


def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(mock_spark)
