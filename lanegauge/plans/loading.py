"""Queries that load, correct or publish extracts. Each writes its output to a scratch directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline

from lanegauge.cluster import new_scratch_dir
from lanegauge.jobs import convert, ingest, publishing, rate_table, repairs
from lanegauge.jobs.cycle import run_cycle
from lanegauge.operators.lanes import collect_distinct_months
from lanegauge.plans import inputs
from lanegauge.rules import IngestRules
from lanegauge.sources.extracts import ExtractStore
from lanegauge.sources.tables import read_table, table_path


def ingest_new_months(
    spark: SparkSession, data_dir: str, rules: IngestRules = inputs.SMALL_FILE_RULES
) -> DataFrame:
    """Ingest new landed months, stopping at the first invalid file. Return each file's status."""
    landing = inputs.load_landing(spark, data_dir)
    store = inputs.store(spark, data_dir)
    return ingest.ingest(landing, store, rules).select(
        "file_id",
        "file_name",
        "month_key",
        "status",
        "reason",
        "rows_written",
        "trips_written",
    )


def monthly_cycle(
    spark: SparkSession, data_dir: str, rules: IngestRules = inputs.SMALL_FILE_RULES
) -> DataFrame:
    """Run the full monthly pipeline (ingest, publish, index, report) and return the bulletin."""
    working_store = inputs.store(spark, data_dir)
    return run_cycle(
        inputs.load_landing(spark, data_dir),
        working_store,
        published=working_store.sibling(new_scratch_dir(spark, "published")),
        index_dir=new_scratch_dir(spark, "index"),
        report_dir=new_scratch_dir(spark, "reports"),
        ingest_rules=rules,
    ).bulletin


def convert_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert every usable workbook to a typed extract without validation, and return the rows."""
    out_dir = new_scratch_dir(spark, "converted")
    convert.convert(inputs.load_workbooks(spark, data_dir), out_dir)
    return convert.read_converted(spark, out_dir, "workbook_id", "bigint")


def publish_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy unpublished months to the published store and return totals for each copied month."""
    published_months = collect_distinct_months(
        read_table(spark, data_dir, "published_months")
    )
    source_dir = table_path(data_dir, "shipments")
    return publishing.publish_folder(
        spark, source_dir, new_scratch_dir(spark, "published"), published_months
    )


def reload_corrected_months(
    spark: SparkSession, data_dir: str, rules: IngestRules = inputs.SMALL_FILE_RULES
) -> DataFrame:
    """Overwrite stored months with their valid re-downloads and return totals before and after."""
    landing = inputs.load_landing(spark, data_dir)
    store = inputs.store(spark, data_dir)
    return repairs.reload_months(landing, store, rules)


def lane_month_upsert(
    spark: SparkSession, data_dir: str, rules: IngestRules = inputs.SMALL_FILE_RULES
) -> DataFrame:
    """Write the lane-month rates, upsert valid landed files and return each row's merge action."""
    table_dir = new_scratch_dir(spark, "rates")
    rate_table.write_rate_table(inputs.load_lane_months(spark, data_dir), table_dir)
    landing = inputs.load_landing(spark, data_dir)
    return rate_table.merge_rates(landing, table_dir, rules)


def quarantine_bad_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid landed rows, quarantine the rest and return one row per invalid cell."""
    out_dir = new_scratch_dir(spark, "salvage")
    store = ExtractStore(spark, f"{out_dir}/sound")
    quarantined_df = repairs.load_with_quarantine(
        inputs.load_landing(spark, data_dir), store, f"{out_dir}/quarantine"
    )
    invalid_cells_df = quarantined_df.select("row_id", "file_id", inline("problems"))
    return invalid_cells_df.select(
        "row_id", "column_name", "file_id", "problem", "cell"
    )


def eligible_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the eligible shipments to a table partitioned by month and read it back."""
    shipments_df = inputs.shipments(spark, data_dir)
    return publishing.publish_eligible(shipments_df, new_scratch_dir(spark, "eligible"))


def commodity_label_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the shipments with missing commodity labels filled and return each code's label."""
    repaired_store = ExtractStore(spark, new_scratch_dir(spark, "labelled"))
    return repairs.repair_labels(inputs.shipments(spark, data_dir), repaired_store)
