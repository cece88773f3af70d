"""Rate queries by lane, route, region and commodity that do not depend on the index basket."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import rint

from lanegauge.operators import lane_profiles, markets, names, routes, sketches
from lanegauge.operators.lanes import aggregate_shipments
from lanegauge.plans import inputs
from lanegauge.sources.tables import read_table


def lane_month_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rate (pesos per tonne-kilometre), volume and density per lane and month."""
    return inputs.load_lane_months(spark, data_dir).drop("km_sum")


def resolved_lane_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lane-month rates after merging town name variants, which otherwise split a lane."""
    places_df = names.resolve_place_names(inputs.shipments(spark, data_dir))
    rates_df = names.aggregate_resolved_lane_months(
        inputs.rows(spark, data_dir), places_df
    )
    return rates_df.select(
        "month_key", "lane", "spellings", "row_count", "trips", "rate"
    )


def route_series(
    spark: SparkSession, data_dir: str, pattern: str = "ALBARIZ.*ZUMAR"
) -> DataFrame:
    """Return a route's monthly rate and trips, aggregated over all lanes matching ``pattern``."""
    series_df = routes.aggregate_route(
        inputs.load_lane_months(spark, data_dir), pattern
    )
    return series_df.withColumn("rate_pesos", rint("rate"))


def watchlist_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the aggregated monthly rate and trips for each route on the watchlist."""
    watchlist_df = read_table(spark, data_dir, "route_watch")
    return routes.aggregate_routes(
        inputs.load_lane_months(spark, data_dir), watchlist_df
    )


def watchlist_lanes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the lanes matched by each watchlist route, to help detect overly broad patterns."""
    lanes_df = aggregate_shipments(inputs.rows(spark, data_dir), ["lane"])
    matched_df = routes.match_lanes_to_routes(
        lanes_df, read_table(spark, data_dir, "route_watch")
    )
    return matched_df.select("route_id", "lane", "trips", "mean_km", "rate")


def route_distance_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the rate formula's assumption of constant distance per lane and measure the error."""
    return lane_profiles.compute_distance_spread(inputs.rows(spark, data_dir))


def lane_density_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile load density to find lanes that meet the threshold on average but often run empty."""
    return lane_profiles.density_spread(inputs.rows(spark, data_dir))


def lane_history_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the completeness of each lane's history, since a gap invalidates its shadow score."""
    return lane_profiles.find_history_gaps(inputs.load_lane_months(spark, data_dir))


def lane_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each lane's rate with its prior-year rate and its trailing twelve-month rate."""
    return lane_profiles.compare_year_over_year(
        inputs.load_lane_months(spark, data_dir)
    )


def commodity_mix_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each lane's monthly rate change into price and commodity mix effects."""
    return lane_profiles.decompose_price_mix(inputs.rows(spark, data_dir))


def commodity_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the market factor and price level for each commodity."""
    return markets.compute_commodity_levels(inputs.rows(spark, data_dir))


def weighted_chain_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a spend-weighted national index to complement the unweighted median factor."""
    return markets.compute_tornqvist_index(inputs.load_lane_months(spark, data_dir))


def department_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly volume and rate by department pair, by origin department and nationally."""
    towns_df = read_table(spark, data_dir, "towns")
    return markets.roll_up_by_department(inputs.rows(spark, data_dir), towns_df)


def direction_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare yearly volume and rate between the two directions of each corridor."""
    return markets.compute_direction_balance(inputs.rows(spark, data_dir))


def approx_rate_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of row-level rates per month and vehicle class."""
    return sketches.estimate_rate_quantiles(inputs.shipments(spark, data_dir))


def approx_network_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct active lane counts per month, per trailing year and over all time."""
    return sketches.estimate_distinct_lanes(inputs.shipments(spark, data_dir))


def approx_busiest_lanes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candidates for each year's busiest lanes without aggregating every lane."""
    return sketches.find_heavy_hitter_lanes(inputs.rows(spark, data_dir))
