"""Approximate aggregations using mergeable sketches, each built in a single scan."""

from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_percentile,
    broadcast,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    isnull,
    xxhash64,
)

from lanegauge.cluster import materialize, register_pickle_by_value
from lanegauge.functions.months import month_window, month_ordinal, year_of
from lanegauge.functions.numbers import row_rate
from lanegauge.operators.lanes import has_lane

register_pickle_by_value(__name__)

_PERCENTILES = {"p10": 0.10, "p50": 0.50, "p90": 0.90, "p99": 0.99}
_BATCHES_PER_MERGE = 16


def estimate_rate_quantiles(shipments_df: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate row rate percentiles by month and vehicle class, within ``1 / accuracy`` in rank."""
    priced_df = shipments_df.filter(
        "paid > 0 AND kg > 0 AND km > 0 AND zero_value_trips = 0 AND liquid_trips = 0"
    )
    estimates = approx_percentile(row_rate(), list(_PERCENTILES.values()), accuracy)
    return priced_df.groupBy("month_key", "vehicle_config").agg(
        count("*").alias("row_count"),
        *[estimates[index].alias(name) for index, name in enumerate(_PERCENTILES)],
    )


def estimate_distinct_lanes(
    shipments_df: DataFrame, lg_config_k: int = 14
) -> DataFrame:
    """Estimate distinct lane counts per month, over the trailing 12 months and cumulatively.

    One HyperLogLog sketch is built per month, and longer windows are unions of those sketches. The
    default sketch size has a standard error of 0.8%.
    """
    lane_hash = xxhash64("origin_name", "dest_name")
    by_month = shipments_df.filter(has_lane()).groupBy("month_key")
    sketches_df = by_month.agg(
        count("*").alias("row_count"),
        hll_sketch_agg(lane_hash, lg_config_k).alias("sketch"),
    )

    def estimate_lanes_since(start_offset: int) -> Column:
        window = month_window("number").rangeBetween(start_offset, Window.currentRow)
        return hll_sketch_estimate(hll_union_agg("sketch").over(window))

    return sketches_df.withColumn("number", month_ordinal(col("month_key"))).select(
        "month_key",
        "row_count",
        hll_sketch_estimate("sketch").alias("lanes_month"),
        estimate_lanes_since(-11).alias("lanes_year"),
        estimate_lanes_since(Window.unboundedPreceding).alias("lanes_ever"),
    )


def find_heavy_hitter_lanes(
    df: DataFrame, min_share: float = 0.005, max_counters: int = 2000
) -> DataFrame:
    """Find all lanes with at least ``min_share`` of a year's trips, and possibly some just below.

    Each task keeps a weighted Misra-Gries summary of at most ``max_counters`` lanes per year, and
    only the summaries are shuffled. Estimates never overcount, and undercount by at most
    ``1 / max_counters`` of the year's trips.
    """
    trips_df = df.filter(col("trips") > 0).select(
        year_of(col("month_key")).alias("year"), "lane", "trips"
    )
    summaries_df = trips_df.mapInArrow(
        lambda batches: _build_misra_gries_summary(batches, max_counters),
        "year int, lane string, trips bigint",
    )
    merged_df = materialize(
        summaries_df.groupBy("year", "lane").agg(F.sum("trips").alias("trips"))
    )
    year_totals_df = merged_df.filter(isnull("lane")).select(
        "year", col("trips").alias("year_trips")
    )
    return (
        merged_df.filter(isnotnull("lane"))
        .join(broadcast(year_totals_df), "year")
        .filter(col("trips") >= (min_share - 1 / max_counters) * col("year_trips"))
        .select("year", "lane", col("trips").alias("trips_estimate"), "year_trips")
    )


def _build_misra_gries_summary(
    batches: Iterable[pa.RecordBatch], max_counters: int
) -> Iterator[pa.RecordBatch]:
    """Yield each year's retained counters, plus a null-lane row holding its exact trip total."""
    summaries: dict[int, pa.Table] = {}
    year_trips = Counter()
    for chunk in batched(batches, _BATCHES_PER_MERGE):
        table = pa.Table.from_batches(chunk)
        for year in table["year"].unique().to_pylist():
            counts = table.filter(pc.equal(table["year"], year)).drop_columns("year")
            year_trips[year] += pc.sum(counts["trips"]).as_py()
            if year in summaries:
                counts = pa.concat_tables([summaries[year], counts])
            summaries[year] = _prune_counters(counts, max_counters)
    for year, summary in summaries.items():
        yield pa.record_batch(
            {
                "year": pa.array([year] * (summary.num_rows + 1), pa.int32()),
                "lane": pa.array([*summary["lane"].to_pylist(), None], pa.string()),
                "trips": pa.array(
                    [*summary["trips"].to_pylist(), year_trips[year]], pa.int64()
                ),
            }
        )


def _prune_counters(counts: pa.Table, max_counters: int) -> pa.Table:
    """Sum trips by lane, subtract any ``max_counters + 1``-th largest sum, and keep the positives."""
    lane_totals = counts.group_by("lane", use_threads=False).aggregate(
        [("trips", "sum")]
    )
    trips = lane_totals["trips_sum"].to_numpy()
    if len(trips) > max_counters:
        trips = trips - np.partition(trips, -max_counters - 1)[-max_counters - 1]
    return pa.table([lane_totals["lane"], trips], schema=counts.schema).filter(
        trips > 0
    )
