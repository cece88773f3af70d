"""Run reports stored alongside job output: one table per run, with one row per file."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from lanegauge.cluster import materialize
from lanegauge.sources.partitions import (
    repartition_for_write,
    list_partition_values,
    read_if_exists,
)

log = logging.getLogger(__name__)


def get_report_dir(out_dir: str) -> str:
    """Return the directory of ``run=<number>`` partitions, which readers of ``out_dir`` ignore."""
    return f"{out_dir}/_report/runs"


def read_reports(
    spark: SparkSession, out_dir: str, schema: StructType | str
) -> DataFrame:
    """Read all reports with their ``run`` number, or return an empty DataFrame if none exist."""
    return read_if_exists(spark, get_report_dir(out_dir), schema)


def write_report(
    report: DataFrame, out_dir: str, is_news: Column | None = None
) -> DataFrame:
    """Write a run's full report, log its path and return it.

    Earlier reports are retained. The write is skipped if the latest report already contains every
    row matching ``is_news`` (all rows by default), so unchanged reruns are idempotent.
    """
    spark = report.sparkSession
    report_dir = get_report_dir(out_dir)
    last_run = max(map(int, list_partition_values(spark, report_dir, "run")), default=0)
    if last_run:
        report = materialize(report)
        rows_to_compare = report if is_news is None else report.filter(is_news)
        if rows_to_compare.subtract(
            read_if_exists(spark, f"{report_dir}/run={last_run}", report.schema)
        ).isEmpty():
            log.info("Nothing new since the report in %s/run=%d", report_dir, last_run)
            return report
    path = f"{report_dir}/run={last_run + 1}"
    repartition_for_write(report).write.parquet(path)
    log.info("The whole report is in %s", path)
    return read_if_exists(spark, path, report.schema)
