"""Decompositions of the lane-by-month panel into common and lane-specific components.

Lane-level data stays on the executors. Only month-indexed vectors and matrices are collected.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    avg,
    broadcast,
    col,
    count,
    exp,
    get,
    inline,
    isnotnull,
    lit,
    log,
    map_from_entries,
    posexplode,
    sqrt,
    transform,
    try_element_at,
    zip_with,
)

from lanegauge.cluster import materialize
from lanegauge.functions.months import month_array
from lanegauge.functions.robust import array_median
from lanegauge.models.series import build_lane_rate_series, compute_gram_matrix
from lanegauge.operators.lanes import collect_distinct_months
from lanegauge.operators.moves import exclude_volatile_lanes
from lanegauge.rules import IndexRules
from lanegauge.scale.quantiles import compute_exact_quantiles

_MIN_VARIANCE_SHARE = 1e-9


def fit_fixed_effects(lane_months: DataFrame) -> DataFrame:
    """Estimate the monthly price ``level`` by least squares with lane and month fixed effects.

    Demeaning by lane eliminates the lane effects and leaves one normal equation per month, which
    is solved exactly. The level is null for months not connected to the first month through a
    chain of shared lanes.
    """
    lane_window = Window.partitionBy("lane")
    panel = materialize(
        lane_months.filter(isnotnull("rate")).select(
            "lane",
            "month_key",
            (log("rate") - avg(log("rate")).over(lane_window)).alias("centred"),
            (1 / sqrt(count("*").over(lane_window))).alias("value"),
        )
    )
    monthly_totals = panel.groupBy("month_key").agg(
        count("*").alias("lanes"), F.sum("centred").alias("centred")
    )
    month_table = monthly_totals.toArrow().sort_by("month_key")
    overlap = compute_gram_matrix(panel, month_table["month_key"].to_pylist())
    normal_matrix = np.diag(month_table["lanes"].to_numpy()) - overlap

    is_connected = _reachable_from_first(overlap > 0)
    free_idx = np.flatnonzero(is_connected)[1:]
    month_effects = np.zeros(month_table.num_rows)
    centred_sums = month_table["centred"].to_numpy()
    month_effects[free_idx] = np.linalg.solve(
        normal_matrix[np.ix_(free_idx, free_idx)], centred_sums[free_idx]
    )
    levels = pa.array(100 * np.exp(month_effects), mask=~is_connected)
    result = month_table.select(["month_key", "lanes"]).append_column("level", levels)
    return lane_months.sparkSession.createDataFrame(result)


def fit_median_polish(
    lane_months: DataFrame, iterations: int = 10, rules: IndexRules = IndexRules()
) -> DataFrame:
    """Fit lane and month effects by Tukey's median polish and return every lane-month's fitted rate.

    Lane medians are computed within a row, so each iteration shuffles only for the month medians.
    """
    lane_series = materialize(build_lane_rate_series(lane_months, rules.min_history))
    lane_counts = dict(
        lane_series.select(inline("rates")).groupBy("month_key").count().collect()
    )
    months = month_array(sorted(lane_counts))
    with_rate_map = lane_series.withColumn("by_month", map_from_entries("rates"))
    dense_rates = transform(months, lambda month: try_element_at("by_month", month))
    lane_series = materialize(with_rate_map.select("lane", dense_rates.alias("rates")))

    month_effects = lit(np.zeros(len(lane_counts)))
    fitted = lane_series.withColumn("lane_effect", lit(0.0))
    for _ in range(iterations):
        adjusted_log_rates = zip_with(
            "rates", month_effects, lambda rate, effect: log(rate) - effect
        )
        fitted = lane_series.withColumn(
            "lane_effect", array_median(array_compact(adjusted_log_rates))
        )
        residuals = (
            fitted.select("lane_effect", posexplode("rates").alias("offset", "rate"))
            .filter(isnotnull("rate"))
            .select("offset", (log("rate") - col("lane_effect")).alias("rest"))
        )
        medians = compute_exact_quantiles(
            residuals,
            ["offset"],
            "rest",
            {"effect": 0.5},
            largest_group=max(lane_counts.values(), default=0),
        )
        month_effects = lit(
            np.array([effect for _, effect in sorted(medians.collect())], dtype=float)
        )

    offset = col("offset")
    return fitted.select("*", posexplode("rates").alias("offset", "rate")).select(
        "lane",
        get(months, offset).alias("month_key"),
        "rate",
        exp(col("lane_effect") + get(month_effects, offset)).alias("fitted_rate"),
    )


def principal_components(
    changes: DataFrame, num_components: int = 3, rules: IndexRules = IndexRules()
) -> DataFrame:
    """Compute each stable lane's ``loading`` on the top principal components of monthly changes.

    The components are eigenvectors of the small month-by-month Gram matrix. Projecting each lane
    onto them gives the same loadings as decomposing the much larger lane-by-lane matrix.
    """
    lane_window = Window.partitionBy("lane")
    stable_changes = exclude_volatile_lanes(
        changes.filter(isnotnull("change")), rules.max_volatility
    )
    centred = stable_changes.select(
        "lane",
        "month_key",
        (col("change") - avg("change").over(lane_window)).alias("value"),
        count("*").over(lane_window).alias("changes"),
    )
    panel = materialize(centred.filter(col("changes") >= rules.min_history))
    months = collect_distinct_months(panel)
    gram = compute_gram_matrix(panel, months)

    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    top_idx = np.flatnonzero(eigenvalues > _MIN_VARIANCE_SHARE * gram.trace())[::-1][
        :num_components
    ]
    weights = pa.table(
        {
            "component": np.repeat(
                np.arange(len(top_idx), dtype=np.int32) + 1, len(months)
            ),
            "month_key": np.tile(np.array(months, dtype=np.int64), len(top_idx)),
            "weight": (
                eigenvectors[:, top_idx] / np.sqrt(eigenvalues[top_idx])
            ).T.ravel(),
            "share": np.repeat(eigenvalues[top_idx] / gram.trace(), len(months)),
        }
    )
    return (
        panel.join(broadcast(panel.sparkSession.createDataFrame(weights)), "month_key")
        .groupBy("component", "lane")
        .agg(
            F.sum(col("value") * col("weight")).alias("loading"),
            F.max("share").alias("variance_share"),
        )
    )


def _reachable_from_first(adjacency: np.ndarray) -> np.ndarray:
    reachable = np.arange(len(adjacency)) == 0
    while (expanded := adjacency[reachable].any(axis=0)).sum() > reachable.sum():
        reachable = expanded
    return reachable
