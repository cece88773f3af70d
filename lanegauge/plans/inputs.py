"""Input loaders shared by the named queries."""

from pyspark.sql import DataFrame, SparkSession

from lanegauge.cluster import new_scratch_dir, ensure_min_partitions
from lanegauge.operators.lanes import (
    aggregate_shipments,
    aggregate_lane_months,
    lane_rows,
)
from lanegauge.operators.moves import (
    with_log_change,
    with_observed_month_step,
    with_residual,
)
from lanegauge.rules import IngestRules
from lanegauge.sources.documents import parse_documents, with_document_month
from lanegauge.sources.extracts import ExtractStore
from lanegauge.sources.landing import Landing
from lanegauge.sources.tables import read_table

# The named queries also run on regional files, which are far smaller than the national download.
SMALL_FILE_RULES = IngestRules(min_rows=10)


def shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all stored shipment rows."""
    return read_table(spark, data_dir, "shipments")


def rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the eligible shipment rows with a ``lane`` column added."""
    return lane_rows(shipments(spark, data_dir))


def load_lane_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load shipments and aggregate them to totals and a rate per lane and month."""
    return aggregate_lane_months(shipments(spark, data_dir))


def load_lane_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly log change in rate for every lane, without applying lane selection."""
    return with_log_change(
        with_observed_month_step(
            load_lane_months(spark, data_dir).select("month_key", "lane", "rate")
        )
    )


def load_residuals_by_town(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lane's log changes and residuals, keyed by origin and destination name."""
    lane_keys = ["origin_name", "dest_name"]
    totals_df = aggregate_shipments(rows(spark, data_dir), ["month_key", *lane_keys])
    return with_residual(
        with_log_change(
            with_observed_month_step(totals_df.select("month_key", *lane_keys, "rate")),
            lane_keys,
        )
    )


def load_landing(spark: SparkSession, data_dir: str) -> Landing:
    """Load the national landing folder from its file and row tables."""
    files_df, rows_df = (
        read_table(spark, data_dir, name) for name in ("drop_files", "drop_rows")
    )
    return Landing.from_tables(files_df, rows_df)


def store(spark: SparkSession, data_dir: str) -> ExtractStore:
    """Create an extract store seeded with all shipments that writes to a new scratch directory."""
    return ExtractStore(
        spark, new_scratch_dir(spark, "extracts"), shipments(spark, data_dir)
    )


def load_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the regional workbooks, partitioned for parallel decoding."""
    return ensure_min_partitions(
        read_table(spark, data_dir, "workbooks"), "workbook_id"
    )


def load_index_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every version of each index document, partitioned for parallel parsing."""
    return ensure_min_partitions(read_table(spark, data_dir, "index_files"), "doc_id")


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and parse the readable index documents, including superseded versions."""
    return with_document_month(
        parse_documents(load_index_files(spark, data_dir)).filter("readable")
    )
