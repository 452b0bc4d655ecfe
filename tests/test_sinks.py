"""Tests that tables stay consistent across failed writes, retries and compaction."""

from __future__ import annotations

from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from storepulse.sources.sinks import AppendTable, KeyedTable
from storepulse.workspace import resolve_output_folder, get_shared_folder
from tests.support import rows


def inject_failure(df):
    return df.where(F.assert_true(F.col("id") < 1).isNull())


def test_append_is_idempotent_and_atomic(spark, output):
    table = AppendTable(spark, output)
    assert table.append(spark.range(2), "first")
    with pytest.raises(PySparkException):
        table.append(inject_failure(spark.range(4)), "second")
    assert not table.append(spark.range(9), "first")
    assert table.append(spark.range(5, 6), "second")
    assert (
        rows(table.read())
        == rows(spark.read.parquet(output), "id")
        == [(0,), (1,), (5,)]
    )


def test_append_rejects_path_traversal_in_part_name(spark, output):
    with pytest.raises(ValueError, match="part name"):
        AppendTable(spark, output).append(spark.range(1), "x/../../elsewhere")


def test_upserts_merge_by_key_and_compaction_preserves_rows(spark, output):
    table = KeyedTable(spark, output, ["id"], compact_after=2)
    expected, history = {}, []
    for version in range(5):
        history.append(sorted(expected.items()))
        expected |= {version: version, version + 1: version}
        changes_df = spark.range(version, version + 2).withColumn(
            "value", F.lit(version)
        )
        assert table.upsert(changes_df, version)
        assert not table.upsert(changes_df.withColumn("value", F.lit(-1)), version)
        assert rows(KeyedTable(spark, output, ["id"]).read()) == sorted(
            expected.items()
        )
    assert rows(table.read(before=4)) == history[4]
    assert all("-full/" in path for path in table.read().inputFiles())


def test_failed_replace_preserves_existing_rows(spark, output):
    table = KeyedTable(spark, output, ["id"])
    table.replace(spark.range(2))
    with pytest.raises(PySparkException):
        table.replace(inject_failure(spark.range(4)))
    assert rows(table.read()) == [(0,), (1,)]
    assert rows(table.replace(spark.range(0))) == []


def test_default_output_folders_are_unique_and_under_shared_folder(spark):
    first_folder = resolve_output_folder(spark, None)
    second_folder = resolve_output_folder(spark, None)
    assert first_folder != second_folder
    assert first_folder.startswith(get_shared_folder(spark))


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
