"""Test the physical plan properties that the jobs rely on at scale."""

from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame

from lanegauge import IngestRules
from lanegauge.cluster import BROADCAST_THRESHOLD_KEY
from lanegauge.jobs.cycle import run_cycle
from lanegauge.operators.lane_profiles import density_spread
from lanegauge.operators.lanes import lane_rows
from lanegauge.operators.outliers import clip_outliers
from lanegauge.plans import index
from lanegauge.sources.extracts import ExtractStore, read_extracts
from lanegauge.sources.files import list_files
from tests.builders import (
    drop,
    make_df,
    make_landing,
    make_lane_series,
    get_file_mtimes,
)


def count_shuffles(plan: str) -> int:
    return plan.count(") Exchange")


@pytest.mark.usefixtures("tight_limits")
def test_file_listing_above_threshold_is_not_broadcast(spark, tmp_path, capsys):
    for i in range(500):
        (tmp_path / f"{i}.xlsx").touch()
    spark.conf.set(BROADCAST_THRESHOLD_KEY, "1k")
    large_df = spark.range(1_000_000).selectExpr("string(id) AS file_id")
    large_df.join(list_files(spark, str(tmp_path)), "file_id").explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_month_filter_prunes_partitions(spark, tmp_path, capsys):
    ExtractStore(spark, str(tmp_path)).write(
        make_df(spark, "shipments", make_lane_series("A → B", [1, 2, 3]))
    )
    read_extracts(spark, str(tmp_path)).filter("month_key <= 202102").explain(
        "formatted"
    )
    (partition_filters,) = [
        line for line in capsys.readouterr().out.splitlines() if "PartitionFil" in line
    ]
    assert "<= 202102" in partition_filters


def test_output_file_count_is_independent_of_input_partitions(spark, tmp_path):
    repartitioned_df = make_df(
        spark, "shipments", make_lane_series("A → B", [1, 2, 3]) * 50
    ).repartition(8)
    ExtractStore(spark, str(tmp_path)).write(repartitioned_df)
    assert len(get_file_mtimes(tmp_path)) == 3


def make_shipments_with_scan_counter(
    spark, rows: list[dict]
) -> tuple[DataFrame, Callable[[], float]]:
    """Return a shipments DataFrame and a function that reports how many times it was scanned."""
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    shipments_df = make_df(spark, "shipments", rows)
    return shipments_df.mapInArrow(
        count_rows, shipments_df.schema
    ), lambda: rows_read.value / len(rows)


def test_cycle_scans_unpartitioned_history_twice(spark, tmp_path):
    history_df, get_scan_count = make_shipments_with_scan_counter(
        spark, make_lane_series("A → B", [1, 2, 3])
    )
    working_store = ExtractStore(spark, f"{tmp_path}/working", history_df)
    stores = working_store, working_store.sibling(f"{tmp_path}/published")
    run_cycle(
        make_landing(spark, drop(202104)),
        *stores,
        *[f"{tmp_path}/out"] * 2,
        IngestRules(10),
    )
    assert get_scan_count() == 2


@pytest.mark.usefixtures("tight_limits")
@pytest.mark.parametrize("operator", [density_spread, clip_outliers])
def test_hot_key_does_not_trigger_second_shipments_scan(spark, operator):
    rows = [
        row
        for tonnes in range(1, 30)
        for row in make_lane_series("A → B", [tonnes], kg=1000.0 * tonnes)
    ]
    shipments_df, get_scan_count = make_shipments_with_scan_counter(spark, rows)
    assert len(operator(lane_rows(shipments_df)).collect()) == get_scan_count() == 1
