"""Aggregate shipment rows into lane-month rates, the base metric for all downstream analysis.

A *lane-month* row totals a lane's eligible freight in one month. It stores additive sums, so it
can be rolled up further without rescanning the shipment rows.
"""

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, count, lit

from lanegauge.functions.months import month_array, period_of
from lanegauge.functions.numbers import density, sum_columns, unit_rate
from lanegauge.functions.text import contains_match
from lanegauge.rules import IndexRules
from lanegauge.schema import LANE_SEPARATOR

ADDITIVE_COLUMNS = ["row_count", "trips", "kg", "paid", "km_sum"]


def eligibility_conditions(rules: IndexRules = IndexRules()) -> dict[str, Column]:
    """Return the predicates that eligible shipments must satisfy, keyed by exclusion reason."""
    return {
        "vehicle": contains_match(col("vehicle_config"), rules.vehicle_pattern),
        "unpaid": col("paid") > 0,
        "zero_value": col("zero_value_trips") == 0,
        "liquid": col("liquid_trips") == 0,
        "short": col("km") >= rules.min_km,
        # Keep rows with a null town code, since it does not imply a same-town trip.
        "same_town": coalesce(col("origin_code") != col("dest_code"), lit(True)),
    }


def filter_eligible_shipments(
    shipments: DataFrame, rules: IndexRules = IndexRules()
) -> DataFrame:
    """Keep eligible shipments: heavy trucks, declared value, dry cargo and long distance."""
    # Reverse the order so that the regex only runs on rows that passed the cheaper predicates.
    return shipments.filter(
        reduce(operator.and_, reversed(eligibility_conditions(rules).values()))
    )


def has_lane() -> Column:
    """Return whether a shipment's origin and destination names are both non-null."""
    return col("origin_name").isNotNull() & col("dest_name").isNotNull()


def with_lane(shipments: DataFrame) -> DataFrame:
    """Add the directed ``lane`` from the unnormalized town names; null if either name is null."""
    return shipments.withColumn(
        "lane", concat("origin_name", lit(LANE_SEPARATOR), "dest_name")
    )


def with_period(shipments: DataFrame) -> DataFrame:
    """Add ``period``, the first day of the row's month."""
    return shipments.withColumn("period", period_of(col("month_key")))


def lane_rows(shipments: DataFrame, rules: IndexRules = IndexRules()) -> DataFrame:
    """Return the eligible shipments that have both town names, with ``lane`` added."""
    return with_lane(filter_eligible_shipments(shipments, rules).filter(has_lane()))


def aggregate_shipments(rows: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Sum shipment rows by ``keys``, and add each group's mean distance, rate and density."""
    totals = rows.groupBy(*keys).agg(
        count("*").alias("row_count"),
        *sum_columns("trips", "kg", "paid"),
        F.sum("km").alias("km_sum")
    )
    return _with_derived_metrics(totals)


def roll_up_lane_months(
    lane_months: DataFrame, keys: Sequence[str], extra_aggs: Sequence[Column] = ()
) -> DataFrame:
    """Roll up lane-months by ``keys``, recomputing the rate from sums instead of averaging rates."""
    return _with_derived_metrics(
        lane_months.groupBy(*keys).agg(*sum_columns(*ADDITIVE_COLUMNS), *extra_aggs)
    )


def aggregate_lane_months(
    shipments: DataFrame, rules: IndexRules = IndexRules()
) -> DataFrame:
    """Aggregate eligible shipments by lane and month, with map-side aggregation and one shuffle."""
    return aggregate_shipments(lane_rows(shipments, rules), ["month_key", "lane"])


def collect_distinct_months(df: DataFrame) -> list[int]:
    """Collect the sorted, distinct month keys. The result is small: one entry per month."""
    return sorted(row.month_key for row in df.select("month_key").distinct().collect())


def create_months_df(spark: SparkSession, month_keys: Iterable[int]) -> DataFrame:
    """Create a DataFrame with one ``month_key`` per row, the inverse of :func:`collect_distinct_months`."""
    return spark.tvf.explode(month_array(month_keys)).toDF("month_key")


def _with_derived_metrics(totals: DataFrame) -> DataFrame:
    # Every row's km is the full route length, so use the unweighted mean instead of the sum.
    mean_km = col("km_sum") / col("row_count")
    return totals.withColumns(
        {
            "mean_km": mean_km,
            "rate": unit_rate(col("paid"), col("kg"), mean_km),
            "density": density(col("kg"), col("trips")),
        }
    )
