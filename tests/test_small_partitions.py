"""Tests for writing, listing and reading many small partitions on executors, in Spark's layout."""

import pytest
from pyspark.errors import PySparkException

from lanegauge.cluster import changed_setting
from lanegauge.sources import small_partitions
from lanegauge.sources.extracts import read_stores, write_stores
from lanegauge.sources.partitions import read_if_exists, overwrite_partitions
from lanegauge.sources.small_partitions import (
    read_small_partitions,
    overwrite_small_partitions,
)
from tests.builders import make_df, make_shipment, get_file_mtimes
from tests.comparing import assert_same_rows


def test_read_stores_avoids_driver_side_file_listing(spark, tmp_path):
    base_df = make_df(
        spark, "shipments", [make_shipment(202101), make_shipment(202102)]
    )
    shipments = base_df.selectExpr("*", "explode(array('007', 'sur/a')) AS folder")
    write_stores(shipments, str(tmp_path))
    stored = read_stores(spark, str(tmp_path))
    assert stored.inputFiles() == []
    assert_same_rows(stored, shipments)


def test_small_partition_io_is_compatible_with_native_spark_io(spark, tmp_path):
    def make_keyed_df(value: int, *keys: str | None):
        return spark.createDataFrame(
            [(value, key) for key in keys], "n bigint, key string"
        )

    path = str(tmp_path / "año [1]")
    special_keys = ["a=b+c 1%", "_ñ/🚚\n", ".", None]
    overwrite_partitions(make_keyed_df(1, "kept", *special_keys[::2]), path, ["key"])
    for value in (2, 3):
        overwrite_small_partitions(make_keyed_df(value, *special_keys), path, ["key"])
    expected = make_keyed_df(1, "kept").union(make_keyed_df(3, *special_keys))
    assert_same_rows(
        read_small_partitions(spark, path, "n bigint", "key string"), expected
    )
    assert_same_rows(read_if_exists(spark, path, expected.schema), expected)


def test_multi_batch_partition_is_written_as_single_file(spark, tmp_path):
    df = spark.range(25_000).selectExpr("id", "least(id, 2) AS key")
    overwrite_small_partitions(df, str(tmp_path), ["key"])
    assert len(get_file_mtimes(tmp_path)) == 3
    stored = read_small_partitions(spark, str(tmp_path), "id bigint", "key bigint")
    assert sorted(stored.collect()) == df.collect()


def test_failed_write_leaves_no_partial_partition(spark, tmp_path, monkeypatch):
    def fail_after_first_batch(batches, key):
        for batch in batches:
            yield batch[key][0].as_py(), batch
            raise ConnectionError("task lost for the test")

    monkeypatch.setattr(small_partitions, "_runs", fail_after_first_batch)
    df = spark.range(10).selectExpr("id", "1 AS key")
    with (
        changed_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "2"),
        pytest.raises(PySparkException, match="task lost"),
    ):
        overwrite_small_partitions(df, str(tmp_path), ["key"])
    assert list(tmp_path.glob("key=*")) == []
