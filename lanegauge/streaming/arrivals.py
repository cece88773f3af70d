"""Streaming validation and ingestion of monthly files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from lanegauge.cluster import scratch_tables, ensure_min_partitions
from lanegauge.functions.months import year_of
from lanegauge.jobs.ingest import load_folders
from lanegauge.jobs.ledger import LEDGER_COLUMNS, build_ledger_entries, log_ledger
from lanegauge.operators.file_checks import REJECTED, SKIPPED, UNREADABLE
from lanegauge.operators.row_checks import count_invalid_rows
from lanegauge.rules import IngestRules
from lanegauge.sources.files import is_hidden
from lanegauge.sources.keyed_table import KeyedTable
from lanegauge.sources.landing import Landing, list_landing_files, has_valid_file_name
from lanegauge.sources.partitions import (
    read_if_exists,
    overwrite_partitions,
    restate_partitions,
)
from lanegauge.streaming.feeds import stream_files
from lanegauge.streaming.runner import start

_LEDGER_SCHEMA = f"file_id string, {LEDGER_COLUMNS}, batch_id bigint"
_NO_BATCH = -1
_COUNTS_SCHEMA = (
    "file_id bigint, month_key bigint, row_count bigint, not_numeric_rows bigint, "
    "negative_rows bigint, wrong_month_rows bigint, unlabelled_rows bigint, trips bigint, "
    "batch_id bigint, year int"
)


def start_workbook_stream(
    files_df: DataFrame,
    out_dir: str,
    rules: IngestRules = IngestRules(),
    every: str | None = None,
) -> StreamingQuery:
    """Load a stream of workbooks into ``<out_dir>/extracts``, validating each independently.

    ``files_df`` has ``file_id``, ``folder``, ``file_name`` and ``content``. A replayed batch
    overwrites its own extracts and ledger partition, and no batch reads the output of earlier
    ones. A stream processes each path only once, so the replacement for a rejected file must be
    loaded by a batch ingest into the same extracts.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        _load_batch(batch_df, batch_id, out_dir, rules)

    return start(
        files_df.withColumn("file_id", col("file_id").cast("string")),
        process_batch,
        out_dir,
        every,
    )


def start_landing_stream(
    spark: SparkSession,
    raw_dir: str,
    out_dir: str,
    rules: IngestRules = IngestRules(),
    every: str | None = None,
) -> StreamingQuery:
    """Load a landing folder like :func:`start_workbook_stream` and report empty and hidden files.

    File streams ignore those files, so they are listed at startup and after every batch. They stay
    in the ledger for as long as they exist: empty downloads as rejected, the others as skipped.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        _load_batch(batch_df, batch_id, out_dir, rules)
        _report_ignored_files(batch_df.sparkSession, raw_dir, out_dir)

    _report_ignored_files(spark, raw_dir, out_dir)
    return start(stream_files(spark, raw_dir), process_batch, out_dir, every)


def read_ledger(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the :func:`start_workbook_stream` ledger, including rejected and skipped workbooks."""
    return read_if_exists(spark, f"{out_dir}/ledger", _LEDGER_SCHEMA)


def counts_table(out_dir: str) -> KeyedTable:
    """Return the table of running counts from :func:`start_row_count_stream`, one row per file."""
    return KeyedTable(
        f"{out_dir}/counts", _COUNTS_SCHEMA, ["file_id"], ["batch_id"], "year"
    )


def start_row_count_stream(
    files_df: DataFrame, rows: DataFrame, out_dir: str, every: str | None = None
) -> StreamingQuery:
    """Count invalid streaming ``rows`` per validly named file in the static table ``files_df``."""

    def upsert_counts(batch_df: DataFrame, batch_id: int) -> None:
        metadata_columns = {
            "batch_id": lit(batch_id),
            "year": year_of(col("month_key")),
        }
        counts_table(out_dir).upsert(batch_df.withColumns(metadata_columns))

    counts_df = count_invalid_rows(Landing.from_tables(files_df, rows).rows)
    return start(counts_df, upsert_counts, out_dir, every, "update")


def _load_batch(
    batch_df: DataFrame, batch_id: int, out_dir: str, rules: IngestRules
) -> None:
    with scratch_tables(batch_df.sparkSession) as scratch:
        landing = Landing.from_workbooks(
            ensure_min_partitions(batch_df, "file_id"), scratch
        )
        decisions = load_folders(
            landing, f"{out_dir}/extracts", rules, stop_at_failure=False
        )
        entries_df = build_ledger_entries(landing.files, decisions).withColumn(
            "batch_id", lit(batch_id)
        )
        overwrite_partitions(entries_df, f"{out_dir}/ledger", ["batch_id"])
    partition_path = f"{out_dir}/ledger/batch_id={batch_id}"
    log_ledger(read_if_exists(batch_df.sparkSession, partition_path, LEDGER_COLUMNS))


def _report_ignored_files(spark: SparkSession, raw_dir: str, out_dir: str) -> None:
    is_download = has_valid_file_name() & ~is_hidden()
    status_columns = {
        "status": when(is_download, REJECTED).otherwise(SKIPPED),
        "reason": when(is_download, UNREADABLE),
        "warned": lit(False),
        "batch_id": lit(_NO_BATCH),
        **dict.fromkeys(["rows_written", "trips_written", "bytes_written"], lit(0)),
    }
    with scratch_tables(spark) as scratch:
        ignored_df = list_landing_files(spark, raw_dir, scratch).filter(
            is_hidden() | (col("size") == 0)
        )
        entries_df = ignored_df.withColumns(status_columns).to(
            StructType.fromDDL(_LEDGER_SCHEMA)
        )
        restate_partitions(entries_df, f"{out_dir}/ledger", "batch_id", [_NO_BATCH])
        log_ledger(entries_df)
