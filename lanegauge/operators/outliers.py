"""Row-level price outlier detection within each lane and month.

Both operators need exact medians per lane-month. Groups that fit in a single task are processed
in one shuffle. Hot groups stay distributed, and their statistics are computed from histograms.
"""

from collections.abc import Iterable, Iterator
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, exp, lit, log, when

from lanegauge.cluster import materialize, register_pickle_by_value
from lanegauge.functions.numbers import KG_PER_TONNE, row_rate, unit_rate
from lanegauge.functions.robust import MAD_SCALE_FACTOR, robust_z_score
from lanegauge.rules import OutlierRules
from lanegauge.scale.groups import rebatch_by_group
from lanegauge.scale.histograms import (
    InMemoryValues,
    HistogramValues,
    compute_order_statistics,
)
from lanegauge.scale.skew import join_lookup, split_hot_groups

register_pickle_by_value(__name__)
register_pickle_by_value(OutlierRules.__module__)

_GROUP_KEYS = ["month_key", "lane"]
_CLIPPED_SCHEMA = (
    "month_key bigint, lane string, row_count bigint, kept_rows bigint, rounds int, "
    "raw_rate double, clipped_rate double"
)


def flag_outliers(rows: DataFrame, rules: OutlierRules = OutlierRules()) -> DataFrame:
    """Return rows whose log rate is an outlier for their lane-month, by robust z-score."""
    output_columns = [*_GROUP_KEYS, "commodity_code", "trips", "kg", "km", "paid"]
    small_df, hot_df = split_hot_groups(
        _with_log_rate(rows.select(*output_columns)), _GROUP_KEYS
    )

    window = Window.partitionBy(*_GROUP_KEYS)
    with_stats_df = (
        small_df.withColumns(
            {"size": F.count("*").over(window), "median": F.median("x").over(window)}
        )
        .filter(col("size") >= rules.min_rows)
        .withColumn("mad", F.median(F.abs(col("x") - col("median"))).over(window))
        .drop("size")
    )
    if hot_df is not None:
        hot_stats_df = compute_order_statistics(
            hot_df, _GROUP_KEYS, "x", lambda values: _median_and_mad(values, rules)
        )
        with_stats_df = with_stats_df.unionByName(
            _join_group_stats(hot_df, hot_stats_df, "median", "mad")
        )

    z_score = robust_z_score(col("x"), col("median"), col("mad"), rules.mad_floor)
    return with_stats_df.filter(F.abs(z_score) > rules.max_score).select(
        *output_columns,
        row_rate().alias("row_rate"),
        exp("median").alias("typical_rate"),
        z_score.alias("z")
    )


def clip_outliers(rows: DataFrame, rules: OutlierRules = OutlierRules()) -> DataFrame:
    """Compute each lane-month's rate before and after iterative outlier removal.

    Removing extreme outliers shrinks the MAD and can expose smaller ones, so the test is repeated
    until no outliers remain.
    """
    log_rates_df = materialize(
        _with_log_rate(rows.select(*_GROUP_KEYS, "kg", "km", "paid"))
    )
    small_df, hot_df = split_hot_groups(log_rates_df, _GROUP_KEYS)
    clipped_df = _clip_small_groups(small_df, rules)
    return (
        clipped_df
        if hot_df is None
        else clipped_df.unionByName(_clip_hot_groups(hot_df, rules))
    )


def _clip_small_groups(rows: DataFrame, rules: OutlierRules) -> DataFrame:
    """Clip each group in memory. Spark sorts it first, so the inliers form a contiguous slice."""

    def clip_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, offsets in rebatch_by_group(batches, _GROUP_KEYS):
            values, starts, sizes = (
                batch["x"].to_numpy(),
                offsets[:-1],
                np.diff(offsets),
            )
            ranges = [
                _find_inlier_range(InMemoryValues(values[a:b].tolist()), rules)
                for a, b in pairwise(offsets)
            ]
            low, high, iterations = np.array(ranges).T
            inlier_mask = (np.repeat(low, sizes) <= values) & (
                values <= np.repeat(high, sizes)
            )
            metrics = {
                "row_count": sizes,
                "kept_rows": np.add.reduceat(inlier_mask, starts),
                "rounds": iterations.astype(np.int32),
                "raw_rate": _compute_group_rates(
                    batch, starts, np.ones_like(inlier_mask)
                ),
                "clipped_rate": _compute_group_rates(batch, starts, inlier_mask),
            }
            yield pa.record_batch(
                {key: batch[key].take(starts) for key in _GROUP_KEYS} | metrics
            )

    sorted_df = rows.repartition(*_GROUP_KEYS).sortWithinPartitions(*_GROUP_KEYS, "x")
    return sorted_df.mapInArrow(clip_partition, _CLIPPED_SCHEMA)


def _clip_hot_groups(rows: DataFrame, rules: OutlierRules) -> DataFrame:
    """Find each group's inlier range of log rates, then aggregate with its rows left distributed."""

    def rate_where(condition: Column) -> Column:
        paid, kg, km = (when(condition, col(name)) for name in ("paid", "kg", "km"))
        return unit_rate(F.sum(paid), F.sum(kg), avg(km))

    ranges_df = compute_order_statistics(
        rows, _GROUP_KEYS, "x", lambda values: _find_inlier_range(values, rules)
    )
    is_inlier = col("x").between(col("low"), col("high"))
    return (
        _join_group_stats(rows, ranges_df, "low", "high", "passes")
        .groupBy(*_GROUP_KEYS)
        .agg(
            F.count("*").alias("row_count"),
            count_if(is_inlier).alias("kept_rows"),
            F.max("passes").cast("int").alias("rounds"),
            rate_where(lit(True)).alias("raw_rate"),
            rate_where(is_inlier).alias("clipped_rate"),
        )
    )


def _median_and_mad(
    values: HistogramValues, rules: OutlierRules
) -> tuple[float | None, float | None]:
    return (
        values.median_and_mad(0, len(values))
        if len(values) >= rules.min_rows
        else (None, None)
    )


def _find_inlier_range(
    values: HistogramValues, rules: OutlierRules
) -> tuple[float, float, int]:
    """Return the min and max inlier values and the number of iterations that removed outliers."""
    bounds = (0, len(values))
    for iterations in count():
        start, stop = bounds
        if stop - start >= rules.min_rows:
            bounds = _find_inlier_ranks(values, start, stop, rules)
        if bounds == (start, stop):
            return values[start], values[stop - 1], iterations


def _find_inlier_ranks(
    values: HistogramValues, start: int, stop: int, rules: OutlierRules
) -> tuple[int, int]:
    median, mad = values.median_and_mad(start, stop)

    def z_score(rank: int) -> float:
        return MAD_SCALE_FACTOR * (values[rank] - median) / max(mad, rules.mad_floor)

    return (
        values.first_where(start, stop, lambda rank: z_score(rank) >= -rules.max_score),
        values.first_where(start, stop, lambda rank: z_score(rank) > rules.max_score),
    )


def _join_group_stats(
    rows: DataFrame, stats_df: DataFrame, *stat_names: str
) -> DataFrame:
    stat_columns = [
        col("figures")[index].alias(name) for index, name in enumerate(stat_names)
    ]
    return join_lookup(rows, stats_df.select(*_GROUP_KEYS, *stat_columns), _GROUP_KEYS)


def _with_log_rate(rows: DataFrame) -> DataFrame:
    return rows.filter(col("kg") > 0).withColumn("x", log(row_rate()))


def _compute_group_rates(
    batch: pa.RecordBatch, starts: list[int], mask: np.ndarray
) -> np.ndarray:
    paid, kg, km = (
        np.add.reduceat(batch[name].to_numpy() * mask, starts)
        for name in ("paid", "kg", "km")
    )
    return paid / (kg / KG_PER_TONNE * (km / np.add.reduceat(mask, starts)))
