"""Incrementally update lane rates and the index as extracts are added or overwritten.

A micro-batch only identifies the months that have new files. Those months are then recomputed from
the extract store, so an overwritten month is never double-counted, replays are idempotent, and late
data is never dropped. The only streaming state is the offsets. A batch is cheap if each file holds
one month, as in the extract store; files that span all months force a full scan.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, inline, isnotnull, lit, struct
from pyspark.sql.streaming import StreamingQuery

from lanegauge.cluster import materialize
from lanegauge.functions.months import year_of
from lanegauge.functions.numbers import sum_columns
from lanegauge.operators import basket
from lanegauge.operators.lanes import collect_distinct_months, aggregate_lane_months
from lanegauge.rules import IndexRules
from lanegauge.sources.extracts import open_extracts
from lanegauge.sources.partitions import (
    repartition_for_write,
    read_if_exists,
    overwrite_partitions,
    restate_partitions,
)
from lanegauge.streaming.feeds import stream_extracts
from lanegauge.streaming.runner import start

_RATES_SCHEMA = (
    "lane string, row_count bigint, trips bigint, kg double, rate double, density double, "
    "month_key bigint"
)
_VOLUMES_SCHEMA = "lane string, trips bigint, year int"
_INDEX_SCHEMA = (
    "lanes array<struct<lane: string, month_key: bigint, rate: double, change: double, "
    "factor: double, residual: double>>"
)


def follow_lane_rates(
    spark: SparkSession,
    extract_dir: str,
    out_dir: str,
    rules: IndexRules = IndexRules(),
    every: str | None = None,
) -> StreamingQuery:
    """Maintain a table of all lane-month rates, overwriting only the months in each batch."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        _refresh_rates(batch_df, extract_dir, out_dir, rules)

    return start(
        stream_extracts(spark, extract_dir).select("month_key"),
        process_batch,
        out_dir,
        every,
    )


def follow_index(
    spark: SparkSession,
    extract_dir: str,
    out_dir: str,
    rules: IndexRules = IndexRules(),
    every: str | None = None,
) -> StreamingQuery:
    """Update the rates, reselect the basket and overwrite the latest index after each batch.

    The top lanes are selected from stored yearly trip totals, and only their rates are read. The
    index is stored as one nested row, so lanes that left the basket are removed even if the new
    basket is empty.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        months = _refresh_rates(batch_df, extract_dir, out_dir, rules)
        rates_df = read_rates(batch_df.sparkSession, out_dir)
        volumes_df = _refresh_volumes(rates_df, months, f"{out_dir}/volumes")
        top_lanes = [
            row.lane
            for row in basket.select_top_lanes(volumes_df, rules.top_n).collect()
        ]
        panel_df = basket.build_basket_panel(
            rates_df.filter(col("lane").isin(top_lanes)), rules
        )
        latest_df = basket.filter_latest_period(panel_df).filter(basket.is_in_basket())
        lane_struct = struct(
            "lane", "month_key", "rate", "change", "factor", "residual"
        )
        index_df = latest_df.agg(
            collect_list(lane_struct).alias("lanes"), lit("latest").alias("issue")
        )
        overwrite_partitions(index_df, f"{out_dir}/index", ["issue"])

    return start(
        stream_extracts(spark, extract_dir).select("month_key"),
        process_batch,
        out_dir,
        every,
    )


def read_rates(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the rates written by either stream, one row per month and lane."""
    return read_if_exists(spark, f"{out_dir}/rates", _RATES_SCHEMA)


def read_latest_index(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the latest index written by :func:`follow_index`, one row per lane."""
    return read_if_exists(spark, f"{out_dir}/index", _INDEX_SCHEMA).select(
        inline("lanes")
    )


def _refresh_rates(
    batch_df: DataFrame, extract_dir: str, out_dir: str, rules: IndexRules
) -> list[int]:
    """Recompute the months that have new rows, sorting by lane to speed up lane filters."""
    months = collect_distinct_months(batch_df.filter(isnotnull("month_key")))
    if months:
        rates_df = aggregate_lane_months(
            open_extracts(batch_df.sparkSession, extract_dir).read(months), rules
        )
        rates_df = materialize(
            rates_df.select("month_key", "lane", "row_count", *basket.MONTHLY_METRICS)
        )
        sorted_df = repartition_for_write(rates_df, "month_key").sortWithinPartitions(
            "month_key", "lane"
        )
        restate_partitions(sorted_df, f"{out_dir}/rates", "month_key", months)
    return months


def _refresh_volumes(
    rates_df: DataFrame, months: list[int], table_dir: str
) -> DataFrame:
    """Recompute per-lane trips for the years containing ``months`` and return all-time totals."""
    years = {month // 100 for month in months}
    affected_df = rates_df.withColumn("year", year_of(col("month_key"))).filter(
        col("year").isin(years)
    )
    yearly_df = affected_df.groupBy("year", "lane").agg(*sum_columns("trips"))
    restate_partitions(
        repartition_for_write(yearly_df, "year"), table_dir, "year", years
    )
    volumes_df = read_if_exists(rates_df.sparkSession, table_dir, _VOLUMES_SCHEMA)
    return volumes_df.groupBy("lane").agg(*sum_columns("trips"))
