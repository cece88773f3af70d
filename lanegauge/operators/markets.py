"""Price metrics beyond the basket: by region, direction and commodity, and for the whole market."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_distinct,
    exp,
    greatest,
    isnotnull,
    isnull,
    least,
    try_divide,
    when,
)

from lanegauge.cluster import materialize
from lanegauge.functions.months import year_of
from lanegauge.functions.numbers import tonne_km, total, sum_columns, unit_rate
from lanegauge.operators.basket import with_price_level
from lanegauge.operators.lanes import aggregate_shipments
from lanegauge.operators.moves import (
    with_log_change,
    with_observed_month_step,
    previous_month_value,
)
from lanegauge.scale.quantiles import compute_exact_quantiles
from lanegauge.scale.skew import join_lookup

ALL, UNKNOWN = "(all)", "(unknown)"


def roll_up_by_department(rows: DataFrame, towns: DataFrame) -> DataFrame:
    """Aggregate monthly volume and price by department pair, by origin department and nationally.

    Distances differ within a department, so tonne-kilometres are computed per row before summing.
    """
    total_tonne_km = F.sum(tonne_km(col("kg"), col("km"))).alias("tonne_km")
    flows = (
        rows.filter(col("kg") > 0)
        .groupBy("month_key", "lane", "origin_code", "dest_code")
        .agg(*sum_columns("trips", "paid"), total_tonne_km)
    )
    for prefix in ("origin", "dest"):
        department_lookup = towns.select("town_code", "department").toDF(
            f"{prefix}_code", f"{prefix}_department"
        )
        flows = join_lookup(flows, department_lookup, [f"{prefix}_code"], "left")

    department_cols = ["origin_department", "dest_department"]
    group_keys = ["month_key", *department_cols]
    origin_rolled_up, dest_rolled_up = map(isnull, department_cols)
    level = when(origin_rolled_up, "nation").when(dest_rolled_up, "origin")
    return (
        flows.fillna(UNKNOWN, department_cols)
        .groupingSets([group_keys, group_keys[:2], group_keys[:1]], *group_keys)
        .agg(
            count_distinct("lane").alias("lanes"),
            *sum_columns("trips", "paid", "tonne_km"),
        )
        .withColumns(
            {"level": level.otherwise("pair"), "rate": try_divide("paid", "tonne_km")}
        )
        .fillna(ALL, department_cols)
        .select(
            "month_key",
            "level",
            *department_cols,
            "lanes",
            "trips",
            "paid",
            "tonne_km",
            "rate",
        )
    )


def compute_direction_balance(rows: DataFrame) -> DataFrame:
    """Compute yearly trips and rates per direction for town pairs served in both directions."""
    origin = col("origin_name")
    dest = col("dest_name")

    def direction_aggregates(in_direction: Column, suffix: str) -> list[Column]:
        trips, paid, kg, km = (
            when(in_direction, col(name)) for name in ("trips", "paid", "kg", "km")
        )
        return [
            bool_or(in_direction).alias(f"served_{suffix}"),
            total(trips).alias(f"trips_{suffix}"),
            unit_rate(F.sum(paid), F.sum(kg), avg(km)).alias(f"rate_{suffix}"),
        ]

    corridors = rows.groupBy(
        year_of(col("month_key")).alias("year"),
        least(origin, dest).alias("town_a"),
        greatest(origin, dest).alias("town_b"),
    ).agg(
        *direction_aggregates(origin < dest, "ab"),
        *direction_aggregates(origin > dest, "ba"),
    )
    return corridors.filter("served_ab AND served_ba").select(
        "year",
        "town_a",
        "town_b",
        "trips_ab",
        "trips_ba",
        "rate_ab",
        "rate_ba",
        try_divide("trips_ab", col("trips_ab") + col("trips_ba")).alias("share_ab"),
        try_divide("rate_ab", "rate_ba").alias("rate_ratio"),
    )


def compute_commodity_levels(rows: DataFrame) -> DataFrame:
    """Compute each commodity's monthly factor (median lane change) and chained price level."""
    series_keys = ["commodity_code", "lane"]
    lane_months = aggregate_shipments(
        rows.filter(isnotnull("commodity_code")), ["month_key", *series_keys]
    )
    panel = with_log_change(
        with_observed_month_step(
            lane_months.select("month_key", *series_keys, "trips", "rate")
        ),
        series_keys,
    )
    changes = panel.filter(isnotnull("change")).drop("lane", "rate", "step")
    factors = compute_exact_quantiles(
        materialize(changes),
        ["commodity_code", "month_key"],
        "change",
        {"factor": 0.5},
        [count("*").alias("lanes"), *sum_columns("trips")],
    )
    return with_price_level(factors, ["commodity_code"]).select(
        "commodity_code", "month_key", "lanes", "trips", "factor", "level"
    )


def compute_tornqvist_index(lane_months: DataFrame) -> DataFrame:
    """Compute a chained national index, weighting lanes by current and previous spending share."""
    changes = with_log_change(
        with_observed_month_step(
            lane_months.select("month_key", "lane", "paid", "rate")
        )
    )
    change = col("change")
    current_spend = when(change.isNotNull(), col("paid"))
    previous_spend = when(change.isNotNull(), col("paid_before"))
    weighted_means = [
        try_divide(F.sum(weight * change), F.sum(weight))
        for weight in (current_spend, previous_spend)
    ]
    monthly_factors = (
        changes.withColumn("paid_before", previous_month_value("paid"))
        .groupBy("month_key")
        .agg(
            count(change).alias("lanes"),
            ((weighted_means[0] + weighted_means[1]) / 2).alias("factor"),
            (total(current_spend) / F.sum("paid")).alias("coverage"),
        )
    )
    return with_price_level(monthly_factors).select(
        "month_key", "lanes", exp("factor").alias("link"), "level", "coverage"
    )
