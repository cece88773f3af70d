"""Diagnostics for the reliability of each lane's rate.

Each series has at most one row per month, so the number of months bounds every window partition.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lag,
    lit,
    row_number,
    struct,
    try_divide,
    when,
)

from lanegauge.cluster import materialize
from lanegauge.functions.months import month_ordinal
from lanegauge.functions.numbers import (
    KG_PER_TONNE,
    density,
    total,
    sum_columns,
    unit_rate,
)
from lanegauge.operators.lanes import aggregate_shipments, roll_up_lane_months
from lanegauge.operators.moves import with_observed_month_step, previous_month_value
from lanegauge.rules import BulletinRules
from lanegauge.scale.quantiles import compute_exact_quantiles
from lanegauge.scale.ranking import most_frequent


def compute_distance_spread(rows: DataFrame) -> DataFrame:
    """Measure each lane's distance variation and the bias from using its unweighted mean."""
    km, row_count = col("km"), col("rows")
    distances = rows.groupBy("lane", "km").agg(
        count("*").alias("rows"), total("kg").alias("kg")
    )
    estimated_kg_km = F.sum("kg") * (F.sum(km * row_count) / F.sum(row_count))
    return distances.groupBy("lane").agg(
        F.sum(row_count).alias("row_count"),
        count("*").alias("distinct_km"),
        F.min(km).alias("min_km"),
        F.max(km).alias("max_km"),
        most_frequent("km", "rows").alias("usual_km"),
        (F.max(row_count) / F.sum(row_count)).alias("usual_share"),
        try_divide(estimated_kg_km, F.sum(col("kg") * km)).alias("formula_ratio"),
    )


def density_spread(
    rows: DataFrame, rules: BulletinRules = BulletinRules()
) -> DataFrame:
    """Compute each lane's overall density, row density quartiles and low-density month count.

    The rows are scanned once, into a frequency table of densities per lane-month.
    """
    trips, kg = col("trips"), col("kg")
    density_counts = materialize(
        rows.groupBy("lane", "month_key", density(kg, trips).alias("load")).agg(
            count("*").alias("rows"), *sum_columns("trips", "kg")
        )
    )
    lane_months = density_counts.groupBy("lane", "month_key").agg(
        count("*").alias("n"), *sum_columns("trips", "kg")
    )
    low_density = (trips > 0) & (kg < rules.headline_density * KG_PER_TONNE * trips)
    lane_stats = materialize(
        lane_months.groupBy("lane").agg(
            density(F.sum(kg), F.sum(trips)).alias("density"),
            count("*").alias("months"),
            count_if(low_density).alias("light_months"),
            F.sum("n").alias("loads"),
        )
    )
    quartiles = compute_exact_quantiles(
        density_counts,
        ["lane"],
        "load",
        {"p25": 0.25, "p50": 0.5, "p75": 0.75},
        largest_group=lane_stats.agg(F.max("loads")).first()[0] or 0,
        frequency="rows",
    )
    return lane_stats.join(quartiles, "lane").select(
        "lane", "density", "p25", "p50", "p75", "months", "light_months"
    )


def find_history_gaps(lane_months: DataFrame) -> DataFrame:
    """Return each priced lane's month range, and its longest streak and gap in axis months."""
    lane_window = Window.partitionBy("lane").orderBy("step")
    step = col("step")
    priced_months = with_observed_month_step(
        lane_months.select("month_key", "lane", "kg")
    ).filter(col("kg") > 0)
    with_streak_ids = priced_months.withColumns(
        {
            "run": step - row_number().over(lane_window),
            "gap": step - lag(step).over(lane_window) - 1,
        }
    )
    streaks = with_streak_ids.groupBy("lane", "run").agg(
        F.min("month_key").alias("first_month"),
        F.max("month_key").alias("last_month"),
        count("*").alias("length"),
        F.max("gap").alias("gap"),
    )
    return streaks.groupBy("lane").agg(
        F.min("first_month").alias("first_month"),
        F.max("last_month").alias("last_month"),
        F.sum("length").alias("priced_months"),
        F.sum(col("length") - 1).alias("changes"),
        F.max("length").alias("longest_run"),
        coalesce(F.max("gap"), lit(0)).cast("bigint").alias("longest_gap"),
    )


def compare_year_over_year(lane_months: DataFrame) -> DataFrame:
    """Compare each lane-month's rate with the year-ago rate and the trailing twelve-month rate."""
    lane_window = Window.partitionBy("lane").orderBy("number")
    rate_year_ago = F.max("rate").over(lane_window.rangeBetween(-12, -12))
    trailing_window = lane_window.rangeBetween(-11, 0)
    paid, kg, km_sum, row_count = (
        F.sum(name).over(trailing_window)
        for name in ("paid", "kg", "km_sum", "row_count")
    )
    return lane_months.withColumn("number", month_ordinal(col("month_key"))).select(
        "lane",
        "month_key",
        "rate",
        rate_year_ago.alias("rate_year_ago"),
        try_divide("rate", rate_year_ago).alias("year_ratio"),
        count("*").over(trailing_window).alias("months_in_window"),
        unit_rate(paid, kg, km_sum / row_count).alias("trailing_rate"),
    )


def decompose_price_mix(rows: DataFrame) -> DataFrame:
    """Split each lane's monthly rate change into price and mix with a Laspeyres commodity index."""
    series_keys = ["lane", "commodity_code"]
    commodity_months = with_observed_month_step(
        aggregate_shipments(rows, ["month_key", *series_keys])
    )
    with_previous = commodity_months.withColumn(
        "before", previous_month_value(struct("rate", "kg"), series_keys)
    )

    current_rate = col("rate")
    previous_rate = col("before.rate")
    weight = col("before.kg")
    is_matched = current_rate.isNotNull() & previous_rate.isNotNull()
    price_ratio = try_divide(
        F.sum(when(is_matched, weight * current_rate)),
        F.sum(when(is_matched, weight * previous_rate)),
    )
    price_aggs = [
        count_if(is_matched).alias("matched"),
        price_ratio.alias("price_ratio"),
    ]
    lane_months = roll_up_lane_months(
        with_previous, ["lane", "month_key", "step"], price_aggs
    )
    return (
        lane_months.withColumn(
            "rate_ratio", try_divide("rate", previous_month_value("rate"))
        )
        .filter(isnotnull("rate_ratio"))
        .withColumn("mix_ratio", try_divide("rate_ratio", "price_ratio"))
        .select(
            "month_key", "lane", "rate_ratio", "matched", "price_ratio", "mix_ratio"
        )
    )
