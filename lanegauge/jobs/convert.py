"""Incrementally convert a backlog of workbooks to Parquet for exploration, without validation."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, size, when

from lanegauge.cluster import materialize, scratch_tables
from lanegauge.functions.cells import is_registry_workbook
from lanegauge.jobs.reports import read_reports, write_report
from lanegauge.operators.file_checks import (
    MISSING_COLUMNS,
    UNREADABLE,
    missing_required_headers,
)
from lanegauge.operators.row_checks import cast_to_shipment_schema
from lanegauge.scale.skew import join_lookup
from lanegauge.schema import SHIPMENT_SCHEMA
from lanegauge.sources.files import list_files, read_files
from lanegauge.sources.small_partitions import (
    read_small_partitions,
    overwrite_small_partitions,
)
from lanegauge.sources.workbooks import is_workbook_summary, read_workbooks

log = logging.getLogger(__name__)


def convert(workbooks: DataFrame, out_dir: str, key: str = "workbook_id") -> DataFrame:
    """Write a typed extract under ``<key>=<value>`` for each registry workbook not yet converted.

    Writes and returns a report with the ``key``, ``file_name`` and ``row_count`` of every workbook
    opened, plus the ``reason`` for any failure. Failed workbooks are retried on the next run.
    Progress is tracked by the reports rather than the extracts, so an empty sheet is read only once.
    """
    return _convert_and_write(
        _filter_unconverted(workbooks, out_dir, key), out_dir, key
    )


def convert_folder(spark: SparkSession, raw_dir: str, out_dir: str) -> DataFrame:
    """:func:`convert` the files under a folder, keyed by path, reading only the new ones."""
    with scratch_tables(spark) as materializer:
        files = list_files(spark, raw_dir, materializer, hidden=True)
        new_files = materialize(_filter_unconverted(files, out_dir, "file_id"))
    return _convert_and_write(read_files(new_files, raw_dir), out_dir, "file_id")


def read_converted(
    spark: SparkSession, out_dir: str, key: str, key_type: str
) -> DataFrame:
    """Read all converted rows: the workbook key, the sheet's ``row_no`` and the shipment columns."""
    schema = f"row_no bigint, {SHIPMENT_SCHEMA}"
    rows = read_small_partitions(spark, out_dir, schema, f"{key} {key_type}")
    return rows.select(key, *rows.drop(key).columns)


def _filter_unconverted(files: DataFrame, out_dir: str, key: str) -> DataFrame:
    schema = f"{key} {dict(files.dtypes)[key]}, reason string"
    converted = read_reports(files.sparkSession, out_dir, schema).filter(
        isnull("reason")
    )
    registry_files = files.filter(is_registry_workbook(col("file_name")))
    return registry_files.join(converted.select(key), key, "left_anti")


def _convert_and_write(workbooks: DataFrame, out_dir: str, key: str) -> DataFrame:
    failure_reason = when(~col("readable"), UNREADABLE).when(
        size(missing_required_headers()) > 0, MISSING_COLUMNS
    )
    with scratch_tables(workbooks.sparkSession) as materializer:
        records = materializer(
            read_workbooks(workbooks.select(key, "file_name", "content"))
        )
        summaries = records.filter(is_workbook_summary())
        files = summaries.select(
            key, "file_name", failure_reason.alias("reason"), "row_count"
        )
        failed_keys = files.filter(isnotnull("reason")).select(key)
        rows = join_lookup(
            records.filter(~is_workbook_summary()), failed_keys, [key], "left_anti"
        )
        overwrite_small_partitions(
            cast_to_shipment_schema(rows, key, "row_no"), out_dir, [key]
        )
        report = write_report(files, out_dir)
    failures = report.filter(isnotnull("reason")).groupBy("reason")
    for reason, count, example_file in sorted(
        failures.agg(F.count("*"), F.min("file_name")).collect()
    ):
        log.warning(
            "Could not convert %d workbook(s), such as %s: %s",
            count,
            example_file,
            reason,
        )
    return report
