"""Ingest ledger: an audit log of each file's load status and validation metrics."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    ifnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from lanegauge.jobs.reports import write_report
from lanegauge.operators.file_checks import (
    ALREADY_LOADED,
    FILE_METRICS,
    LOADED,
    REJECTED,
    SKIPPED,
    UNREADABLE,
)
from lanegauge.sources.landing import has_valid_file_name

log = logging.getLogger(__name__)

LEDGER_COLUMNS = (
    "folder string, file_name string, month_key bigint, status string, reason string, "
    "row_count bigint, bad_columns array<string>, months_found array<string>, "
    "undated_rows bigint, unlabelled_share double, warned boolean, rows_written bigint, "
    "trips_written bigint, bytes_written bigint"
)


def build_ledger_entries(files: DataFrame, file_statuses: DataFrame) -> DataFrame:
    """Build one row per file with its ``status``, ``reason``, metrics and write counts.

    Metrics are set only for files that were attempted and readable. ``trips_written`` is null if
    it overflows 64 bits.

    Args:
        files: All discovered files.
        file_statuses: The validation result, load status and extract ``size`` of each file that
            was validated.
    """
    is_loaded = col("status") == LOADED
    was_read = is_loaded | (col("reason") != UNREADABLE)
    default_status = when(has_valid_file_name(), ALREADY_LOADED).otherwise(SKIPPED)
    all_files = files.select(
        "file_id", "folder", "file_name", "month_key", default_status.alias("unchecked")
    )
    results = file_statuses.drop("folder", "file_name", "month_key")
    return all_files.join(results, "file_id", "left").select(
        *all_files.drop("unchecked").columns,
        coalesce("status", "unchecked").alias("status"),
        "reason",
        *[when(was_read, col(name)).alias(name) for name in FILE_METRICS],
        when(is_loaded, col("warned")).otherwise(False).alias("warned"),
        when(is_loaded, col("row_count")).otherwise(0).alias("rows_written"),
        when(is_loaded, col("trips")).otherwise(0).alias("trips_written"),
        when(is_loaded, zeroifnull("size"))
        .otherwise(0)
        .cast("bigint")
        .alias("bytes_written"),
    )


def write_ledger(files: DataFrame, file_statuses: DataFrame, out_dir: str) -> DataFrame:
    """Build the ledger, write it as the report for ``out_dir``, then log and return it."""
    entries = build_ledger_entries(files, file_statuses)
    ledger = write_report(entries, out_dir, is_news=col("status") != ALREADY_LOADED)
    log_ledger(ledger)
    return ledger


def log_ledger(ledger: DataFrame) -> None:
    """Log a summary of each outcome with its file count, naming an example file in warnings."""
    first_file = F.min(struct(concat_ws("/", "folder", "file_name"), "bad_columns"))
    summary = ledger.groupBy("status", "warned", ifnull("reason", lit(""))).agg(
        F.count("*"), first_file, F.sum("rows_written"), F.sum("bytes_written")
    )
    for status, warned, reason, count, (path, bad_columns), *write_totals in sorted(
        summary.collect()
    ):
        if status == REJECTED:
            error_detail = " ".join([reason, *(bad_columns or [])])
            log.warning(
                "Rejected %d file(s), such as %s: %s", count, path, error_detail
            )
        elif status == SKIPPED:
            log.warning(
                "Skipped %d file(s), such as %s: no monthly download", count, path
            )
        else:
            log.info(
                "%s: %d file(s); rows written: %d, bytes: %d",
                status,
                count,
                *write_totals,
            )
        if warned:
            log.warning(
                "Loaded %d file(s), such as %s, but many labels are blank", count, path
            )
