"""Route aggregation. A route combines all lanes matching a regex into one time series."""

from functools import reduce
from itertools import batched

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_list,
    count,
    explode,
    inline,
    struct,
    when,
)

from lanegauge.cluster import materialize
from lanegauge.functions.text import contains_match
from lanegauge.operators.lanes import ADDITIVE_COLUMNS, roll_up_lane_months

_PATTERNS_PER_PASS = 50


def match_lanes(lane_months_df: DataFrame, pattern: str) -> DataFrame:
    """Filter to lanes whose name contains a case-insensitive match of the regex."""
    return lane_months_df.filter(contains_match(col("lane"), pattern))


def aggregate_route(lane_months_df: DataFrame, pattern: str) -> DataFrame:
    """Compute the monthly rate, lane count and trip count across all lanes matching a pattern."""
    return _aggregate_matched_lanes(match_lanes(lane_months_df, pattern), ["month_key"])


def match_lanes_to_routes(lanes_df: DataFrame, routes_df: DataFrame) -> DataFrame:
    """Return one row per lane and ``route_id`` whose ``pattern`` matches that lane.

    Patterns are inlined as literals in the query plan, so each is compiled once and evaluated once
    per lane, and no cross join is needed. Long watchlists are processed in batches, one pass each.
    """
    routes_df = routes_df.select("route_id", "pattern").dropna()
    first_routes = routes_df.limit(_PATTERNS_PER_PASS + 1).collect()
    if len(first_routes) <= _PATTERNS_PER_PASS:
        return _match_route_batch(lanes_df, tuple(first_routes))
    lanes_df = materialize(lanes_df)
    batches = batched(routes_df.toLocalIterator(), _PATTERNS_PER_PASS)
    return reduce(
        DataFrame.union,
        [materialize(_match_route_batch(lanes_df, batch)) for batch in batches],
    )


def aggregate_routes(lane_months_df: DataFrame, routes_df: DataFrame) -> DataFrame:
    """Compute :func:`aggregate_route` for every ``route_id`` and ``pattern`` in a watchlist."""
    monthly_metrics = collect_list(struct("month_key", *ADDITIVE_COLUMNS)).alias(
        "months"
    )
    matched_df = match_lanes_to_routes(
        lane_months_df.groupBy("lane").agg(monthly_metrics), routes_df
    )
    return _aggregate_matched_lanes(
        matched_df.select("route_id", inline("months")), ["route_id", "month_key"]
    )


def _match_route_batch(lanes_df: DataFrame, routes: tuple[Row, ...]) -> DataFrame:
    match_exprs = [
        when(contains_match(col("lane"), pattern), route_id)
        for route_id, pattern in routes
    ]
    matched_route_ids = array_compact(array(*match_exprs).cast("array<bigint>"))
    return lanes_df.withColumn("route_id", explode(matched_route_ids))


def _aggregate_matched_lanes(
    lane_months_df: DataFrame, group_keys: list[str]
) -> DataFrame:
    aggregated_df = roll_up_lane_months(
        lane_months_df, group_keys, [count("*").alias("lanes")]
    )
    return aggregated_df.select(*group_keys, "lanes", "trips", "rate")
