"""Test that a task retried after a partial failure produces the same output as a clean run."""

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame

from lanegauge import IngestRules
from lanegauge.jobs.ingest import ingest, load_folders
from lanegauge.scale.skew import join_lookup
from lanegauge.sources.extracts import ExtractStore, read_stores
from lanegauge.sources.files import write_files
from lanegauge.sources.landing import Landing
from tests.builders import drop, make_landing, make_shipment, get_file_mtimes
from tests.comparing import assert_same_rows


def fail_first_attempt(df: DataFrame) -> DataFrame:
    """Return the same rows, failing each task's first attempt after it has emitted all batches."""

    def fail_once(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("task lost for the test")

    return df.mapInArrow(fail_once, df.schema)


def test_ingest_counts_and_stores_each_row_exactly_once(spark, tmp_path):
    landing = make_landing(spark, drop(202101), drop(202102))
    store = ExtractStore(spark, str(tmp_path))
    ledger_df = ingest(
        Landing(landing.files, fail_first_attempt(landing.rows)),
        store,
        IngestRules(min_rows=10),
    )
    assert [row.rows_written for row in ledger_df.collect()] == [10, 10]
    assert_same_rows(store.read(), [make_shipment(202101), make_shipment(202102)] * 10)


def test_load_folders_writes_one_file_per_month_regardless_of_partitioning(
    spark, tmp_path
):
    landing = make_landing(spark, drop(202101), drop(202102))
    repartitioned_landing = Landing(
        landing.files, fail_first_attempt(landing.rows.repartition(4))
    )
    results_df = load_folders(
        repartitioned_landing, str(tmp_path), IngestRules(min_rows=10)
    )
    sizes = sorted(path.stat().st_size for path in get_file_mtimes(tmp_path))
    assert sorted(row.size for row in results_df.collect()) == sizes
    stored_df = read_stores(spark, str(tmp_path)).drop("folder")
    assert_same_rows(stored_df, [make_shipment(202101), make_shipment(202102)] * 10)


def test_write_files_leaves_no_duplicate_or_partial_files(spark, tmp_path):
    files_df = spark.range(20).selectExpr(
        "string(id) AS file_id", "repeat('x', id) AS content"
    )
    write_files(fail_first_attempt(files_df), str(tmp_path))
    contents_by_name = {path.name: path.read_text() for path in tmp_path.glob("[!.]*")}
    assert contents_by_name == {str(size): "x" * size for size in range(20)}


@pytest.mark.usefixtures("tight_limits")
def test_salted_join_does_not_drop_or_duplicate_rows(spark):
    skewed_df = spark.range(200).selectExpr("id", "least(id, 2) AS key")
    joined_df = join_lookup(
        fail_first_attempt(skewed_df), spark.range(3).toDF("key"), ["key"]
    )
    assert_same_rows(joined_df, skewed_df)
