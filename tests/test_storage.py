"""Tests for partitioned folders, the shared scratch folder and the positional layout."""

from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from quotelake.schema import LONG, TEXT, MissingColumnsError, build_schema
from quotelake.session import setting
from quotelake.sources.folders import PartitionedFolder
from quotelake.sources.scratch import new_scratch_path, get_shared_folder
from tests.builders import list_data_files, make_df, make_refined_row
from tests.comparison import assert_rows

SCHEMA = build_schema(key=TEXT, value=LONG, day=TEXT)


@pytest.fixture
def folder(spark, tmp_path):
    folder = PartitionedFolder(spark, str(tmp_path / "table"), SCHEMA, ["day"])
    folder.append(
        spark.createDataFrame([("a", 1, "01"), ("b", 2, "01"), ("c", 3, "02")], SCHEMA)
    )
    return folder


def make_refined_df(spark, *rows):
    return make_df(spark, "refined_quotes", [make_refined_row(*row) for row in rows])


def test_upsert_preserves_unmatched_rows_and_removes_staging_files(spark, folder):
    written = folder.upsert(
        spark.createDataFrame([("a", 9, "01"), ("d", 4, "3")], SCHEMA), ["key"]
    )
    assert written == [("01",), ("3",)]
    assert_rows(
        folder.read(), [("a", 9, "01"), ("b", 2, "01"), ("c", 3, "02"), ("d", 4, "3")]
    )
    assert_rows(folder.read([("02",), ("77",)]), [("c", 3, "02")])
    assert len(list_data_files(folder.location)) == 3


def test_recovers_from_interrupted_partition_overwrite(spark, folder, monkeypatch):
    original_replace = folder.replace

    def fail_after_partial_write(df):
        original_replace(df.filter("key = 'a'"))
        raise OSError("stopped")

    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(folder, "replace", fail_after_partial_write)
        folder.upsert(spark.createDataFrame([("a", 9, "01")], SCHEMA), ["key"])
    assert folder.read().count() == 2
    assert folder.recover() == [("01",)]
    assert_rows(folder.read(), [("a", 9, "01"), ("b", 2, "01"), ("c", 3, "02")])
    assert folder.recover() == []


def test_replace_rejects_missing_columns(folder):
    with pytest.raises(MissingColumnsError, match="value"):
        folder.replace(folder.read().drop("value"))


def test_large_partition_is_written_by_multiple_tasks(spark, folder):
    df = spark.range(50_000, numPartitions=8)
    df = df.selectExpr("md5(string(id)) AS key", "id AS value", "'09' AS day")
    with setting(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "200k"):
        folder.replace(df)
    assert (
        sum(name.startswith("day=09") for name in list_data_files(folder.location)) > 4
    )


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert new_scratch_path(spark, "job").startswith(
        spark.conf.get("spark.checkpoint.dir") + "/job-"
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
