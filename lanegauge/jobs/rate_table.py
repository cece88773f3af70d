"""Maintain the lane-month rate table incrementally, without recomputing the full history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, lit, when

from lanegauge.cluster import materialize
from lanegauge.jobs.repairs import validate_landing_files
from lanegauge.operators.lanes import (
    collect_distinct_months,
    aggregate_lane_months,
    create_months_df,
)
from lanegauge.operators.row_checks import cast_to_shipment_schema
from lanegauge.rules import IndexRules, IngestRules
from lanegauge.sources.landing import Landing
from lanegauge.sources.partitions import (
    repartition_for_write,
    read_if_exists,
    overwrite_partitions,
)

_KEY_COLUMNS = ["month_key", "lane"]
_VALUE_COLUMNS = ["row_count", "trips", "rate"]
_SCHEMA = "lane string, row_count bigint, trips bigint, rate double, month_key bigint"


def write_rate_table(lane_months: DataFrame, table_dir: str) -> None:
    """Write lane-month rates, overwriting only the month partitions present in ``lane_months``."""
    output_df = repartition_for_write(
        lane_months.select(*_KEY_COLUMNS, *_VALUE_COLUMNS), "month_key"
    )
    overwrite_partitions(output_df, table_dir, ["month_key"])


def read_rate_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """Read the lane-month rates, excluding placeholder rows."""
    return read_if_exists(spark, table_dir, _SCHEMA).filter(isnotnull("lane"))


def merge_rates(
    landing: Landing,
    table_dir: str,
    ingest_rules: IngestRules = IngestRules(),
    index_rules: IndexRules = IndexRules(),
) -> DataFrame:
    """Recompute the rates for each valid file's month and overwrite only those partitions.

    Returns every lane-month present before or after the merge, with its ``action``.
    """
    spark = landing.files.sparkSession
    file_id_by_month, _ = validate_landing_files(landing, ingest_rules)
    is_affected_month = col("month_key").isin(*file_id_by_month)
    new_rates = aggregate_lane_months(
        cast_to_shipment_schema(landing.rows_of(file_id_by_month.values())), index_rules
    )
    existing_rates = read_rate_table(spark, table_dir).filter(is_affected_month)

    action = when(isnull("row_count"), "deleted").when(col("existed"), "updated")
    merged = materialize(
        existing_rates.select(*_KEY_COLUMNS, lit(True).alias("existed"))
        .join(new_rates, _KEY_COLUMNS, "full")
        .select(
            *_KEY_COLUMNS, action.otherwise("inserted").alias("action"), *_VALUE_COLUMNS
        )
    )
    upserts = merged.filter(col("action") != "deleted")
    # A month with no lanes left gets a null placeholder row so its partition is still overwritten.
    empty_months = create_months_df(
        spark, file_id_by_month.keys() - collect_distinct_months(upserts)
    )
    write_rate_table(
        upserts.unionByName(empty_months, allowMissingColumns=True), table_dir
    )

    unchanged = (
        read_rate_table(spark, table_dir)
        .filter(~is_affected_month)
        .withColumn("action", lit("kept"))
    )
    return merged.unionByName(unchanged)
