"""Test that label repair shuffles shipments only when their partitioning requires it."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, get, lit

from lanegauge.jobs.repairs import repair_labels
from lanegauge.sources.extracts import ExtractStore
from tests.builders import make_df, month, make_shipment, get_file_mtimes
from tests.comparing import assert_same_rows

WRITER_SETTINGS = ["spark.sql.maxConcurrentOutputFileWriters", "parquet.block.size"]
# Synthetic commodities: tied labels, an empty label, a code with no label, and null codes.
GOODS = [
    (1, None),
    (1, "sal"),
    (1, "SAL"),
    (2, None),
    (3, ""),
    (3, None),
    (None, "CAL"),
]
GOODS += [(None, None)]
TASKS, ROWS = 3, 90_000


class SpyStore(ExtractStore):
    """An ExtractStore that prints the query plan and records the settings of each write."""

    def write(self, shipments_df: DataFrame, in_month_order: bool = False) -> None:
        shipments_df.explain()
        self.settings = [self.spark.conf.get(name, None) for name in WRITER_SETTINGS]
        self.gathers = not in_month_order
        super().write(shipments_df, in_month_order)


def make_shipments_df(
    spark, month_key_expr: str, size: int = ROWS, tasks: int = TASKS
) -> DataFrame:
    """Build shipments that cycle through GOODS, with months from a SQL expression over ``id``."""
    goods_index = (col("id") % len(GOODS)).cast("int")
    codes, labels = (
        get(lit(list(values)), goods_index) for values in zip(*GOODS, strict=True)
    )
    columns = {name: lit(value) for name, value in make_shipment().items()}
    columns |= {
        "month_key": expr(month_key_expr),
        "commodity_code": codes,
        "commodity": labels,
    }
    df = spark.range(size, numPartitions=tasks).withColumns(columns)
    return df.to(make_df(spark, "shipments", []).schema)


def repair_and_verify(shipments_df: DataFrame, store_dir) -> SpyStore:
    """Run label repair into a SpyStore, verify every stored row, and return the store."""
    store = SpyStore(shipments_df.sparkSession, str(store_dir))
    repair_labels(shipments_df, store)
    expected_label = expr(
        "coalesce(commodity, CASE commodity_code WHEN 1 THEN 'SAL' WHEN 3 THEN '' END)"
    )
    actual_and_expected = store.read(), shipments_df.withColumn(
        "commodity", expected_label
    )
    assert_same_rows(*(df.groupBy(df.columns).count() for df in actual_and_expected))
    return store


def test_input_clustered_by_month_is_not_shuffled_or_sorted(spark, tmp_path, capsys):
    store = repair_and_verify(
        make_shipments_df(spark, "202101 + id div 60000"), tmp_path
    )
    assert (
        not store.gathers and "Exchange hashpartitioning" not in capsys.readouterr().out
    )
    assert len(get_file_mtimes(tmp_path)) == TASKS
    max_open_files, row_group_bytes = map(int, store.settings)
    assert 0 < max_open_files * row_group_bytes <= 128 << 20
    assert not any(spark.conf.get(name, None) for name in WRITER_SETTINGS)


@pytest.mark.usefixtures("tight_limits")
def test_shuffles_only_unlabeled_rows_when_lookup_is_too_large_to_broadcast(
    spark, tmp_path, capsys
):
    store = repair_and_verify(
        make_shipments_df(spark, "202101 + id div 60000"), tmp_path
    )
    plan_above_union, _ = capsys.readouterr().out.split("Union")
    assert not store.gathers and "Exchange" not in plan_above_union
    assert len(get_file_mtimes(tmp_path)) == TASKS + len(store.months())


def test_interleaved_months_are_repartitioned(spark, tmp_path):
    store = repair_and_verify(make_shipments_df(spark, "202101 + id % 5"), tmp_path)
    assert len(get_file_mtimes(tmp_path)) == 5 and not any(store.settings)


def test_repartitions_when_months_per_task_exceed_open_writer_limit(
    spark, tmp_path, capsys
):
    months = ", ".join(str(month(i)) for i in range(24))
    shipments_df = make_shipments_df(
        spark, f"array({months})[int(id div 25000)]", size=600_000, tasks=1
    )
    store = repair_and_verify(shipments_df, tmp_path)
    assert store.gathers or "REBALANCE" in capsys.readouterr().out


def test_empty_input_produces_no_labels_or_partitions(spark, tmp_path):
    store = ExtractStore(spark, str(tmp_path))
    assert repair_labels(make_df(spark, "shipments", []), store).isEmpty()
    assert store.months() == []
