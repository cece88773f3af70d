"""Queries that fit statistical models to validate and extend the index."""

from pyspark.sql import DataFrame, SparkSession

from lanegauge.models import (
    bootstrap,
    comovement,
    decompositions,
    fares,
    forecast,
    peers,
    trends,
)
from lanegauge.operators import moves
from lanegauge.plans import inputs


def factor_bootstrap_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 90% bootstrap confidence interval for each month's network-wide factor."""
    return bootstrap.bootstrap_median_interval(
        inputs.load_lane_changes(spark, data_dir)
    )


def lane_month_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit lane and month fixed effects to estimate a national price level unbiased by lane mix."""
    return decompositions.fit_fixed_effects(inputs.load_lane_months(spark, data_dir))


def median_polish_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit monthly rates by median polish for lanes with enough history, including missing months."""
    return decompositions.fit_median_polish(inputs.load_lane_months(spark, data_dir))


def market_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top three principal components of rate changes to test if one factor suffices."""
    return decompositions.principal_components(
        inputs.load_lane_changes(spark, data_dir)
    )


def market_betas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each lane's beta to the market factor. The index assumes a beta of 1."""
    return trends.fit_factor_betas(
        moves.with_residual(inputs.load_lane_changes(spark, data_dir))
    )


def lane_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an outlier-robust Theil-Sen price trend for each lane with enough history."""
    return trends.fit_theil_sen_trends(inputs.load_lane_months(spark, data_dir))


def origin_comovement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of market-adjusted residuals for lanes sharing an origin."""
    return comovement.origin_correlations(
        inputs.load_residuals_by_town(spark, data_dir)
    )


def origin_cohesion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each lane's residuals with the mean of the other lanes from the same origin.

    The cost is linear in the number of lanes.
    """
    return comovement.origin_cohesion(inputs.load_residuals_by_town(spark, data_dir))


def fare_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress trip price on distance, load and time for each vehicle class."""
    return fares.fit_fares(inputs.shipments(spark, data_dir))


def unpaid_value_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute ``paid`` for rows with no declared value, and for a holdout month for evaluation."""
    return fares.impute_paid(inputs.shipments(spark, data_dir))


def lane_rate_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next month's rate for lanes with enough history, with a six-month rolling backtest."""
    return forecast.forecast_rates(inputs.load_lane_months(spark, data_dir))


def lane_peer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster lanes into five peer groups by volume, distance, load and price."""
    return peers.cluster_lanes(inputs.rows(spark, data_dir))
