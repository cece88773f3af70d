"""Merge archived index documents into a single table of all published figures."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline, when, year

from lanegauge.cluster import materialize
from lanegauge.operators.publications import DOCUMENT_KEYS, WRITE_ORDER
from lanegauge.schema import LANE_METRICS
from lanegauge.sources.documents import LANES_TYPE, parse_documents, with_document_month
from lanegauge.sources.keyed_table import KeyedTable
from lanegauge.sources.tables import SCHEMAS


def archive_table(archive_dir: str) -> KeyedTable:
    """Return the table that holds the latest document for each edition and month.

    Lanes stay nested so that a rerun with fewer lanes, or none, replaces the entire month.
    """
    schema = (
        "edition_id bigint, doc_id bigint, written_at timestamp_ntz, factor_pct double, "
        f"lanes {LANES_TYPE}, month_key bigint"
    )
    return KeyedTable(
        f"{archive_dir}/documents", schema, DOCUMENT_KEYS, WRITE_ORDER, "month_key"
    )


def quarantine_table(out_dir: str) -> KeyedTable:
    """Return the table of unparseable documents, stored as is and partitioned by year written."""
    schema = f"{SCHEMAS['index_files']}, year int"
    return KeyedTable(f"{out_dir}/unreadable", schema, ["doc_id"], WRITE_ORDER, "year")


def quarantine_unreadable_documents(files: DataFrame, out_dir: str) -> DataFrame:
    """Parse documents once, quarantine the unreadable ones for inspection and return the rest."""
    is_readable = col("readable")
    parsed = with_document_month(parse_documents(files))
    parsed = materialize(parsed.withColumn("body", when(~is_readable, col("body"))))
    unreadable = parsed.filter(~is_readable).select(
        *files.columns, year("written_at").alias("year")
    )
    quarantine_table(out_dir).upsert(unreadable)
    return parsed.filter(is_readable).drop("body")


def upsert_documents(files: DataFrame, archive_dir: str) -> None:
    """Upsert documents into the archive. The operation is idempotent and order-independent."""
    archive_table(archive_dir).upsert(
        quarantine_unreadable_documents(files, archive_dir)
    )


def read_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read the published figures, with one row per edition, month and lane."""
    lane_rows = archive_table(archive_dir).read(spark).select("*", inline("lanes"))
    return lane_rows.select(
        *DOCUMENT_KEYS, "lane", "doc_id", "factor_pct", *LANE_METRICS
    )
