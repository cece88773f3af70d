"""Single-scan index scenarios: point-in-time vintages, threshold sensitivity and leave-one-out."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    isnotnull,
    lag,
    lit,
    sort_array,
    struct,
    when,
)

from lanegauge.cluster import materialize
from lanegauge.functions.months import month_window, month_array
from lanegauge.functions.robust import array_median
from lanegauge.operators import basket
from lanegauge.operators.lanes import aggregate_shipments, lane_rows, create_months_df
from lanegauge.rules import IndexRules

VINTAGE_KEYS = ("vintage",)


@dataclass(frozen=True)
class ThresholdGrid:
    """Candidate values for each threshold. The index is computed once per combination."""

    min_km: Sequence[int] = (200, 600)
    top_n: Sequence[int] = (10, 20, 100)
    min_density: Sequence[int] = (5, 10)
    max_volatility_pct: Sequence[int] = (10, 20)


def build_vintage_panels(
    lane_months_df: DataFrame, vintages: Sequence[int], rules: IndexRules = IndexRules()
) -> DataFrame:
    """Build the basket panel for each ``vintage`` using only data up to and including that month.

    Cumulative trips never decrease, so a lane can be in a vintage's top N only if it was in the
    top N of its last active month. This limits candidates to ``top_n`` per month regardless of
    network size, and only those are replicated across later vintages.
    """
    lane_months_df = materialize(
        lane_months_df.select("month_key", "lane", *basket.MONTHLY_METRICS)
    )
    is_in_vintage = col("month_key") <= col("vintage")
    cumulative_trips = F.sum("trips").over(
        Window.partitionBy("lane").orderBy("month_key")
    )
    running_totals_df = lane_months_df.select(
        "month_key", "lane", cumulative_trips.alias("trips")
    )
    candidates_df = (
        basket.select_top_lanes(running_totals_df, rules.top_n, ["month_key"])
        .withColumn("vintage", explode(month_array(vintages)))
        .filter(is_in_vintage)
        .repartition("vintage")
        .groupBy("vintage", "lane")
        .agg(F.max("trips").alias("trips"))
    )
    top_lanes_df = basket.select_top_lanes(
        candidates_df, rules.top_n, VINTAGE_KEYS
    ).select("vintage", "lane")
    selected_df = (
        lane_months_df.join(broadcast(top_lanes_df), "lane")
        .filter(is_in_vintage)
        .repartition("vintage")
    )
    grid_df = basket.build_lane_month_grid(
        basket.build_lane_histories(selected_df, VINTAGE_KEYS),
        rules.min_density,
        VINTAGE_KEYS,
    )
    return basket.decompose_changes(grid_df, rules.max_volatility, VINTAGE_KEYS)


def compute_revisions(panels_df: DataFrame, vintages: Sequence[int]) -> DataFrame:
    """Return each vintage's basket entries and exits, with its original and restated factors."""
    month = col("month_key")
    is_current = col("vintage") == max(vintages, default=0)
    basket_df = materialize(
        panels_df.filter(
            basket.is_in_basket() & (col("is_latest") | is_current)
        ).select("vintage", "month_key", "is_latest", "lane", "factor")
    )
    published_df = basket.filter_latest_period(basket_df).select(
        col("vintage").alias("month_key"),
        "lane",
        when(month == col("vintage"), col("factor")).alias("first_factor"),
    )
    restated_df = basket_df.filter(is_current).select(
        month, col("factor").alias("current_factor")
    )
    all_vintages_df = create_months_df(panels_df.sparkSession, vintages)
    monthly_df = (
        published_df.unionByName(restated_df, allowMissingColumns=True)
        .unionByName(all_vintages_df, allowMissingColumns=True)
        .groupBy("month_key")
        .agg(
            sort_array(collect_list("lane")).alias("lanes"),
            F.max("first_factor").alias("first_factor"),
            F.max("current_factor").alias("current_factor"),
        )
    )
    prev_lanes = coalesce(lag("lanes").over(month_window()), array())
    return monthly_df.select(
        "month_key",
        array_except("lanes", prev_lanes).alias("entered"),
        array_except(prev_lanes, "lanes").alias("exited"),
        "first_factor",
        "current_factor",
    )


def compute_threshold_sensitivity(
    shipments_df: DataFrame,
    thresholds: ThresholdGrid = ThresholdGrid(),
    rules: IndexRules = IndexRules(),
) -> DataFrame:
    """Compute the monthly market factor for every combination of thresholds.

    Only the distance threshold affects the lane-month aggregates, so the other thresholds are
    exploded after the top lanes have been selected.
    """
    eligible_df = (
        lane_rows(shipments_df, replace(rules, min_km=min(thresholds.min_km)))
        .withColumn("min_km", explode(lit(list(thresholds.min_km))))
        .filter(col("km") >= col("min_km"))
    )
    lane_months_df = aggregate_shipments(eligible_df, ["min_km", "month_key", "lane"])
    histories_df = basket.build_lane_histories(lane_months_df, ["min_km"])
    candidates_df = (
        basket.select_top_lanes(histories_df, max(thresholds.top_n), ["min_km"])
        .withColumn("top_n", explode(lit(list(thresholds.top_n))))
        .filter(col("trips_rank") <= col("top_n"))
        .withColumn("min_density", explode(lit(list(thresholds.min_density))))
        .withColumn(
            "max_volatility_pct", explode(lit(list(thresholds.max_volatility_pct)))
        )
    )
    scenario_keys = ["min_km", "top_n", "min_density", "max_volatility_pct"]
    grid_df = basket.build_lane_month_grid(
        candidates_df, col("min_density"), scenario_keys
    )
    panels_df = basket.decompose_changes(
        grid_df, col("max_volatility_pct") / 100, scenario_keys
    )
    factors_df = basket.get_monthly_factors(panels_df, scenario_keys).filter(
        col("lanes") > 0
    )
    return factors_df.select(*scenario_keys, "month_key", "lanes", "factor")


def compute_leave_one_out_residuals(panel_df: DataFrame) -> DataFrame:
    """Compute each basket lane's residual against a market factor that excludes that lane.

    A lane contributes to the median it is compared with, which biases its residual toward zero in
    a small basket.
    """
    basket_changes = collect_list(struct("lane", "change")).over(
        Window.partitionBy("month_key")
    )
    other_lanes = F.filter("moves", lambda entry: entry["lane"] != col("lane"))
    return (
        panel_df.filter(isnotnull("residual"))
        .withColumn("moves", basket_changes)
        .withColumn("factor_without", array_median(other_lanes["change"]))
        .withColumn("residual_without", col("change") - col("factor_without"))
        .select(
            "month_key",
            "lane",
            "factor",
            "residual",
            "factor_without",
            "residual_without",
        )
    )
