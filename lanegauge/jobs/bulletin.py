"""Publish bulletins from stored index documents."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    explode,
    format_string,
    lit,
    map_from_arrays,
    nullif,
    when,
)

from lanegauge.cluster import materialize
from lanegauge.functions.months import format_month_key
from lanegauge.functions.pages import render_html_page, render_markdown_page
from lanegauge.jobs.reports import write_report
from lanegauge.operators.bulletin import bulletins
from lanegauge.rules import BulletinRules
from lanegauge.sources.documents import read_latest_documents
from lanegauge.sources.files import TOP_FOLDER, write_files

log = logging.getLogger(__name__)

PUBLISHED, FAILED = "published", "failed"
BULLETIN_COLUMNS = [
    "month",
    "months_available",
    "factor_pct",
    "headline",
    "summary",
    "table_rows",
]


def publish_bulletins(
    spark: SparkSession,
    index_dir: str,
    report_dir: str,
    rules: BulletinRules = BulletinRules(),
) -> DataFrame:
    """Render each edition's latest document and write it as the monthly and the latest bulletin.

    Bulletins for other months are preserved. If an edition's latest document is unreadable, its
    ``status`` is 'failed' and no pages are written, because falling back to an older month would
    be misleading. The status of every edition is written to a report.
    """
    generated = bulletins(read_latest_documents(spark, index_dir), rules)
    status = when(col("readable"), PUBLISHED).otherwise(FAILED).alias("status")
    bulletins_df = materialize(
        generated.select("edition", "month_key", status, *BULLETIN_COLUMNS, "table")
    )
    write_bulletins(bulletins_df.filter(col("status") == PUBLISHED), report_dir)

    write_report(bulletins_df.select("edition", "month_key", "status"), report_dir)
    failures = bulletins_df.filter(col("status") == FAILED)
    failure_count, example_edition = failures.agg(count("*"), F.min("edition")).first()
    if failure_count:
        log.warning(
            "No bulletin for edition %s (%d in all): unreadable document",
            example_edition,
            failure_count,
        )
    return bulletins_df.drop("table")


def write_bulletins(bulletins_df: DataFrame, report_dir: str) -> None:
    """Write each edition's monthly page, plus its latest copies in Markdown and HTML."""
    monthly_file_name = format_string(
        "boletin_%s.md", format_month_key(col("month_key"))
    )
    file_names = array(monthly_file_name, lit("boletin_ultimo.md"), lit("index.html"))
    pages = map_from_arrays(
        file_names, array("markdown", "markdown", render_html_page())
    )
    files = bulletins_df.withColumn("markdown", render_markdown_page()).select(
        "edition", explode(pages).alias("file_name", "content")
    )
    path = concat_ws("/", nullif("edition", lit(TOP_FOLDER)), "file_name")
    write_files(files.withColumn("file_id", path), report_dir)
