"""Correlations between the residuals of lanes that share an origin.

Correlating each lane with the rest of its origin takes linear time. Pairwise correlation outputs
one row per pair but never shuffles pairs: each lane is aggregated into a vector, an origin's lanes
are hash-partitioned into blocks, and each task compares two blocks using matrix operations. This
spreads a skewed origin, such as a port with thousands of destinations, over many small tasks.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    covar_pop,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    size,
    stddev_pop,
    struct,
    when,
    xxhash64,
)

from lanegauge.cluster import materialize, register_pickle_by_value
from lanegauge.models.series import to_dense_matrix
from lanegauge.scale.skew import join_lookup

register_pickle_by_value(__name__)

_PAIR_SCHEMA = "origin_name string, dest_a string, dest_b string, months bigint, correlation double"
# Residuals with a range below this are treated as constant, to allow for rounding error.
_MIN_VALUE_RANGE = 1e-9


def origin_cohesion(panel: DataFrame, min_months: int = 12) -> DataFrame:
    """Correlate each lane's residuals with the mean residual of its origin's other lanes.

    Only months in which the origin has at least one other lane are used. The Pearson correlation
    is null if either series is constant.
    """
    group_keys = ["origin_name", "month_key"]
    residual = col("residual")
    residuals = panel.where(residual.isNotNull()).select(
        *group_keys, "dest_name", "residual"
    )
    origin_totals = residuals.groupBy(group_keys).agg(
        F.sum(residual).alias("sum"), count("*").alias("lanes")
    )
    peer_mean = (col("sum") - residual) / (col("lanes") - 1)
    has_variance = (
        least(F.max(residual) - F.min(residual), F.max(peer_mean) - F.min(peer_mean))
        >= _MIN_VALUE_RANGE
    )
    stddev_product = stddev_pop(residual) * stddev_pop(peer_mean)
    return (
        join_lookup(residuals, origin_totals.where("lanes > 1"), group_keys)
        .groupBy("origin_name", "dest_name")
        .agg(
            count("*").alias("months"),
            when(has_variance, covar_pop(residual, peer_mean) / stddev_product).alias(
                "correlation"
            ),
        )
        .where(col("months") >= min_months)
    )


def origin_correlations(
    panel: DataFrame, min_months: int = 12, block_size: int = 128
) -> DataFrame:
    """Compute Pearson correlations for same-origin lane pairs sharing at least ``min_months``."""
    entry = struct("month_key", col("residual").alias("value"))
    lane_series = materialize(
        panel.where(isnotnull("residual"))
        .groupBy("origin_name", "dest_name")
        .agg(collect_list(entry).alias("series"))
        .where(size("series") >= min_months)
    )
    origin_counts = (
        lane_series.groupBy("origin_name")
        .agg(count("*").alias("lanes"))
        .where("lanes > 1")
    )
    num_blocks = ceil(col("lanes") / block_size)
    tiles = (
        join_lookup(lane_series, origin_counts, ["origin_name"])
        .withColumn("block", pmod(xxhash64("dest_name"), num_blocks))
        .withColumn("partner", explode(sequence(lit(0), num_blocks - 1)))
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
    )

    def correlate(tile: pa.Table) -> pa.Table:
        return _correlate_tile(tile.sort_by("dest_name"), min_months)

    return tiles.groupBy("origin_name", "low", "high").applyInArrow(
        correlate, _PAIR_SCHEMA
    )


def _correlate_tile(tile: pa.Table, min_months: int) -> pa.Table:
    series = tile["series"].combine_chunks()
    months = np.unique(series.flatten().field("month_key").to_numpy())
    residuals = to_dense_matrix(series, months, np.nan)
    observed = (~np.isnan(residuals)).astype(np.float32)
    overlap_counts = (observed @ observed.T).astype(np.int64)

    pair_mask = np.triu(overlap_counts >= min_months, k=1)
    if tile["low"][0] != tile["high"][0]:
        # Skip within-block pairs, which are computed by that block's diagonal tile.
        block_ids = tile["block"].to_numpy()
        pair_mask &= block_ids[:, None] != block_ids
    a, b = np.nonzero(pair_mask)
    return pa.table(
        {
            "origin_name": tile["origin_name"].take(a),
            "dest_a": tile["dest_name"].take(a),
            "dest_b": tile["dest_name"].take(b),
            "months": overlap_counts[a, b],
            "correlation": pa.array(
                _rowwise_pearson(residuals[a], residuals[b]), from_pandas=True
            ),
        }
    )


def _rowwise_pearson(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Correlate matching rows over pairwise-complete columns; NaN if either row is constant."""
    paired = np.where(np.isnan(left + right), np.nan, [left, right])
    has_variance = (
        np.nanmax(paired, axis=2) - np.nanmin(paired, axis=2) >= _MIN_VALUE_RANGE
    ).all(axis=0)
    x, y = np.nan_to_num(paired - np.nanmean(paired, axis=2, keepdims=True))
    norm_product = np.sqrt((x * x).sum(axis=1) * (y * y).sum(axis=1))
    return np.clip(
        (x * y).sum(axis=1) / np.where(has_variance, norm_product, np.nan), -1, 1
    )
