"""Freight index queries: basket, history, scores, vintages and the network-wide index."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline

from lanegauge.cluster import new_scratch_dir
from lanegauge.jobs import index, matrices
from lanegauge.operators import basket, moves, scenarios, scores
from lanegauge.operators.lanes import collect_distinct_months
from lanegauge.plans import inputs
from lanegauge.sources.tables import table_path


def build_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest month's index document and return its published lane metrics."""
    extract_dir = table_path(data_dir, "shipments")
    document_df = index.index_folder(
        spark, extract_dir, new_scratch_dir(spark, "index")
    )
    return document_df.select("month_key", inline("lanes")).select(*index.INDEX_COLUMNS)


def lane_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each lane is in the index or excluded for volume, load or volatility."""
    return basket.explain_selection(inputs.load_lane_months(spark, data_dir))


def basket_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each month's comparable freight covered by the basket lanes."""
    return basket.compute_market_coverage(inputs.load_lane_months(spark, data_dir))


def index_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each basket lane's monthly rate change into market factor and residual."""
    basket_df = basket.build_basket_panel(
        inputs.load_lane_months(spark, data_dir)
    ).filter(basket.is_in_basket())
    return basket_df.select("month_key", "lane", "rate", "change", "factor", "residual")


def market_factor_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly market factor and chain it into a price level."""
    panel_df = basket.build_basket_panel(inputs.load_lane_months(spark, data_dir))
    return basket.with_price_level(basket.get_monthly_factors(panel_df))


def factor_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each lane's leave-one-out residual, excluding that lane from the market factor."""
    return scenarios.compute_leave_one_out_residuals(
        basket.build_basket_panel(inputs.load_lane_months(spark, data_dir))
    )


def shadow_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the basket's robust z-scores for later calibration and read them back."""
    return index.publish_scores(
        inputs.shipments(spark, data_dir), new_scratch_dir(spark, "scores")
    )


def index_history_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a document for every month, restated with the current basket, and read them back."""
    shipments_df = inputs.shipments(spark, data_dir)
    return index.publish_history(
        shipments_df, new_scratch_dir(spark, "history")
    ).select(
        "month",
        "months_available",
        "light_lanes",
        "volatile_lanes",
        "factor_pct",
        "lanes",
    )


def index_vintages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the index as it would have been published in each past month."""
    shipments_df = inputs.shipments(spark, data_dir)
    return index.publish_vintages(shipments_df, new_scratch_dir(spark, "vintages"))


def index_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly basket turnover and how each month's factor was later restated."""
    vintages = collect_distinct_months(inputs.shipments(spark, data_dir))
    panels_df = scenarios.build_vintage_panels(
        inputs.load_lane_months(spark, data_dir), vintages
    )
    return scenarios.compute_revisions(panels_df, vintages)


def gate_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the market factor over a grid of thresholds to measure its sensitivity to them."""
    return scenarios.compute_threshold_sensitivity(inputs.shipments(spark, data_dir))


def wide_panel_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export month-by-lane matrices of rate, trips and weight for the busiest loaded lanes."""
    shipments_df = inputs.shipments(spark, data_dir)
    return matrices.export_wide_panel(shipments_df, new_scratch_dir(spark, "matrices"))


def network_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the index over all comparable lanes nationwide instead of only the top lanes."""
    panel_df = moves.build_network_panel(inputs.load_lane_months(spark, data_dir))
    return panel_df.select(
        "month_key", "lane", "trips", "rate", "change", "factor", "residual"
    )


def network_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute robust z-scores for the whole network, skipping missing months in sparse lanes."""
    panel_df = moves.build_network_panel(inputs.load_lane_months(spark, data_dir))
    return scores.compute_gap_tolerant_scores(panel_df).select(*index.SCORE_COLUMNS)


def network_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's five lanes that deviated most from the market, network-wide."""
    movers_df = moves.get_monthly_top_movers(
        moves.build_network_panel(inputs.load_lane_months(spark, data_dir))
    )
    return movers_df.select(
        "month_key", "position", "lane", "rate", "change_pct", "residual_pct"
    )


def alert_threshold_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest alerts using a threshold derived from all earlier scores."""
    panel_df = moves.build_network_panel(inputs.load_lane_months(spark, data_dir))
    return scores.backtest_alerts(scores.compute_gap_tolerant_scores(panel_df))
