"""Ingest landing files into monthly extracts. A file is fully validated before it is written."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from lanegauge.cluster import materialize, scratch_tables
from lanegauge.functions.months import month_map
from lanegauge.jobs.ledger import write_ledger
from lanegauge.operators.file_checks import LOADED, validate_files, with_load_status
from lanegauge.operators.row_checks import cast_to_shipment_schema
from lanegauge.rules import IngestRules
from lanegauge.scale.skew import join_lookup
from lanegauge.sources.extracts import ExtractStore, with_extract_size, write_stores
from lanegauge.sources.files import read_files
from lanegauge.sources.landing import Landing, list_landing_files, has_valid_file_name
from lanegauge.sources.paths import exists


def filter_pending_months(landing: Landing, store: ExtractStore) -> Landing:
    """Return the validly named files whose month is not yet in the store."""
    return landing.only(~col("month_key").isin(store.months()))


def ingest(
    landing: Landing, store: ExtractStore, rules: IngestRules = IngestRules()
) -> DataFrame:
    """Load one folder's new months into a store in order, stopping at the first invalid file.

    Existing months are neither validated nor modified, so reruns are idempotent and resume from
    the failed file once it is fixed. Returns the ledger, which is also written as a report.
    """
    file_statuses = materialize(
        with_load_status(validate_files(filter_pending_months(landing, store), rules))
    )
    accepted = file_statuses.filter(col("status") == LOADED)
    file_id_by_month = dict(accepted.select("month_key", "file_id").collect())
    if file_id_by_month:
        store.write(
            cast_to_shipment_schema(landing.rows_of(file_id_by_month.values())),
            in_month_order=True,
        )
    size_by_month = month_map(
        {month: store.extract_bytes(month) for month in file_id_by_month}, "bigint"
    )
    statuses_with_size = file_statuses.withColumn(
        "size", size_by_month[col("month_key")]
    )
    return write_ledger(landing.files, statuses_with_size, store.path)


def ingest_folder(
    spark: SparkSession,
    raw_dir: str,
    store_dir: str,
    rules: IngestRules = IngestRules(),
) -> DataFrame:
    """Run :func:`ingest` on the workbooks directly in ``raw_dir``, reading only new months."""
    store = ExtractStore(spark, store_dir)
    with scratch_tables(spark) as scratch:
        return ingest(
            Landing.from_folder(spark, raw_dir, scratch, store.months()), store, rules
        )


def ingest_folders(
    spark: SparkSession, raw_dir: str, out_dir: str, rules: IngestRules = IngestRules()
) -> DataFrame:
    """Ingest all folders under ``raw_dir`` in one batch, each into ``<out_dir>/folder=<name>``.

    An invalid file blocks only its own folder. Workbooks that already have an extract are not
    read. Returns the ledger, which is also written as a report.
    """
    with scratch_tables(spark) as scratch:
        files = list_landing_files(spark, raw_dir, scratch)
        pending_files = files.filter(has_valid_file_name())
        if exists(spark, out_dir):
            loaded_files = with_extract_size(
                pending_files.drop("size"), out_dir
            ).filter(isnotnull("size"))
            pending_files = scratch(
                pending_files.join(
                    loaded_files.select("file_id"), "file_id", "left_anti"
                )
            )
        landing = Landing.from_workbooks(read_files(pending_files, raw_dir), scratch)
        return write_ledger(files, load_folders(landing, out_dir, rules), out_dir)


def load_folders(
    landing: Landing,
    out_dir: str,
    rules: IngestRules = IngestRules(),
    stop_at_failure: bool = True,
) -> DataFrame:
    """Validate files across folders, write the accepted ones and return each file's status."""
    file_statuses = materialize(
        with_load_status(validate_files(landing, rules), stop_at_failure)
    )
    # Most files pass, so anti-join on the excluded ones, which are more likely to fit a broadcast.
    excluded_files = file_statuses.filter(col("status") != LOADED).select("file_id")
    accepted_rows = join_lookup(landing.rows, excluded_files, ["file_id"], "left_anti")
    write_stores(cast_to_shipment_schema(accepted_rows, "folder"), out_dir)
    return with_extract_size(file_statuses, out_dir)
