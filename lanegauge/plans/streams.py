"""Queries that run a streaming job over all available input and return its stored output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lanegauge.cluster import new_scratch_dir
from lanegauge.plans.inputs import SMALL_FILE_RULES
from lanegauge.rules import IngestRules
from lanegauge.sources.tables import read_table, table_path
from lanegauge.streaming import arrivals, movers, rates
from lanegauge.streaming.feeds import stream_table


def stream_workbook_ingest(
    spark: SparkSession, data_dir: str, rules: IngestRules = SMALL_FILE_RULES
) -> DataFrame:
    """Ingest workbooks as they land and return the ledger. A bad file does not block others."""
    out_dir = new_scratch_dir(spark, "workbook-stream")
    files_df = stream_table(spark, data_dir, "workbooks").withColumns(
        {"file_id": col("workbook_id"), "folder": col("folder_id").cast("string")}
    )
    arrivals.start_workbook_stream(files_df, out_dir, rules).awaitTermination()
    return arrivals.read_ledger(spark, out_dir).select(
        col("file_id").cast("bigint").alias("workbook_id"),
        "month_key",
        "status",
        "reason",
        "rows_written",
        "trips_written",
    )


def stream_drop_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running counts of invalid rows for each landed file."""
    out_dir = new_scratch_dir(spark, "row-stream")
    files_df = read_table(spark, data_dir, "drop_files")
    rows_df = stream_table(spark, data_dir, "drop_rows")
    arrivals.start_row_count_stream(files_df, rows_df, out_dir).awaitTermination()
    return arrivals.counts_table(out_dir).read(spark).drop("batch_id", "year")


def stream_lane_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly rates per lane, updated as shipments arrive, including any late data."""
    out_dir = new_scratch_dir(spark, "rate-stream")
    rates.follow_lane_rates(
        spark, table_path(data_dir, "shipments"), out_dir
    ).awaitTermination()
    rates_df = rates.read_rates(spark, out_dir)
    return rates_df.select("month_key", "lane", "row_count", "trips", "rate", "density")


def stream_index_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest index, republished whenever shipments arrive."""
    out_dir = new_scratch_dir(spark, "index-stream")
    rates.follow_index(
        spark, table_path(data_dir, "shipments"), out_dir
    ).awaitTermination()
    return rates.read_latest_index(spark, out_dir)


def stream_latest_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five movers per edition, updated as documents arrive or are rewritten."""
    out_dir = new_scratch_dir(spark, "mover-stream")
    movers.start_movers_stream(
        stream_table(spark, data_dir, "index_files"), out_dir
    ).awaitTermination()
    return movers.read_movers(spark, out_dir)
