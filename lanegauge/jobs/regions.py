"""Run the monthly pipeline for many regions in one batch, isolating failures per region."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    isnull,
    sort_array,
    try_sum,
    when,
    zeroifnull,
)

from lanegauge.cluster import materialize, scratch_tables
from lanegauge.functions.months import is_valid_month_key
from lanegauge.jobs.bulletin import (
    BULLETIN_COLUMNS,
    FAILED,
    PUBLISHED,
    publish_bulletins,
)
from lanegauge.jobs.ingest import ingest_folders
from lanegauge.jobs.reports import write_report
from lanegauge.operators import basket
from lanegauge.operators.file_checks import REJECTED
from lanegauge.operators.lanes import aggregate_shipments, lane_rows
from lanegauge.rules import BulletinRules, IndexRules, IngestRules
from lanegauge.scale.skew import join_lookup
from lanegauge.sources.documents import write_documents
from lanegauge.sources.extracts import read_stores

log = logging.getLogger(__name__)

STATUS_EMPTY = "empty"

_REGION_KEYS = ["folder"]


def run_regional_cycle(
    spark: SparkSession,
    raw_dir: str,
    work_dir: str,
    ingest_rules: IngestRules = IngestRules(),
    index_rules: IndexRules = IndexRules(),
    bulletin_rules: BulletinRules = BulletinRules(),
) -> DataFrame:
    """Ingest each folder under ``raw_dir`` and publish a separate index and bulletin for it.

    All regions share the same Spark jobs at each stage. Stages persist their output to
    ``extracts``, ``index`` or ``reports`` and read the previous stage's output from storage, so
    an interrupted run can safely be retried.

    Returns:
        The stored report, with each ``folder``'s ``months_loaded``, ``rejected_file`` (if any) and
        ``status``: 'failed' if it has an invalid stored month or its trip count overflows, 'empty'
        if it has no eligible shipments, and otherwise 'published', along with the bulletin.
    """
    ledger = ingest_folders(spark, raw_dir, f"{work_dir}/extracts", ingest_rules)
    rejected_file = F.max(when(col("status") == REJECTED, col("file_name")))
    ingest_summary = ledger.groupBy(_REGION_KEYS).agg(
        rejected_file.alias("rejected_file")
    )

    with scratch_tables(spark) as scratch:
        shipments = scratch(read_stores(spark, f"{work_dir}/extracts"))
        store_summary = materialize(_summarize_stores(shipments))
        valid_shipments = join_lookup(
            shipments,
            store_summary.filter("broken").select(_REGION_KEYS),
            _REGION_KEYS,
            "left_anti",
        )
        documents = materialize(_build_latest_documents(valid_shipments, index_rules))
    write_documents(documents, f"{work_dir}/index", edition="folder")

    bulletins = publish_bulletins(
        spark, f"{work_dir}/index", f"{work_dir}/reports", bulletin_rules
    )
    region_bulletins = bulletins.select(
        col("edition").alias("folder"), *BULLETIN_COLUMNS
    )
    current_bulletins = region_bulletins.join(documents, _REGION_KEYS, "left_semi")
    status = (
        when(col("broken"), FAILED)
        .when(isnull("month"), STATUS_EMPTY)
        .otherwise(PUBLISHED)
    )
    regions = ingest_summary.join(store_summary, _REGION_KEYS, "full").join(
        current_bulletins, _REGION_KEYS, "left"
    )
    results = regions.select(
        "folder",
        status.alias("status"),
        coalesce("months_loaded", array()).alias("months_loaded"),
        "rejected_file",
        *BULLETIN_COLUMNS,
    )
    report = write_report(results, work_dir)
    unpublished = report.filter(col("status") != PUBLISHED).groupBy("status")
    for region_status, count, folder in sorted(
        unpublished.agg(F.count("*"), F.min("folder")).collect()
    ):
        log.warning(
            "No bulletin for %d region(s), such as %s: %s", count, folder, region_status
        )
    return report


def _summarize_stores(shipments: DataFrame) -> DataFrame:
    has_trip_overflow = try_sum(zeroifnull("trips")).isNull()
    monthly_trips = shipments.groupBy(*_REGION_KEYS, "month_key").agg(
        try_sum(zeroifnull("trips"))
    )
    is_invalid_month = ~is_valid_month_key(col("month_key")) | isnull("trips")
    return (
        monthly_trips.toDF(*_REGION_KEYS, "month_key", "trips")
        .groupBy(_REGION_KEYS)
        .agg(
            sort_array(collect_list("month_key")).alias("months_loaded"),
            (bool_or(is_invalid_month) | has_trip_overflow).alias("broken"),
        )
    )


def _build_latest_documents(shipments: DataFrame, rules: IndexRules) -> DataFrame:
    lane_months = aggregate_shipments(
        lane_rows(shipments, rules), [*_REGION_KEYS, "month_key", "lane"]
    )
    scored = basket.with_shadow_scores(
        basket.build_basket_panel(lane_months, rules, _REGION_KEYS), rules, _REGION_KEYS
    )
    snapshot = basket.build_lane_snapshot(
        basket.filter_latest_period(scored), _REGION_KEYS
    )
    return basket.build_index_documents(snapshot, _REGION_KEYS)
