"""Publish shipments downstream as a copy of the extract store and as a curated freight table."""

import logging
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from lanegauge.operators.audits import compute_monthly_totals
from lanegauge.operators.lanes import filter_eligible_shipments, with_lane, with_period
from lanegauge.rules import IndexRules
from lanegauge.sources.extracts import ExtractStore, open_extracts
from lanegauge.sources.partitions import (
    repartition_for_write,
    read_if_exists,
    restate_partitions,
)

log = logging.getLogger(__name__)


def sync_extracts(
    source: ExtractStore, target: ExtractStore, listed: Collection[int] = ()
) -> list[int]:
    """Copy the months that are in neither ``target`` nor ``listed``, and return their keys."""
    new_months = sorted(set(source.months()) - {*target.months(), *listed})
    if new_months:
        target.write(source.read(new_months), in_month_order=source.history is None)
    log.info("Published %d new month(s): %s", len(new_months), new_months)
    return new_months


def publish_folder(
    spark: SparkSession,
    source_dir: str,
    published_dir: str,
    listed: Collection[int] = (),
) -> DataFrame:
    """Run :func:`sync_extracts` between folders and return the new months' totals in the target."""
    target = ExtractStore(spark, published_dir)
    new_months = sync_extracts(open_extracts(spark, source_dir), target, listed)
    return compute_monthly_totals(target.read(new_months))


def publish_eligible(
    shipments: DataFrame, table_dir: str, rules: IndexRules = IndexRules()
) -> DataFrame:
    """Overwrite the table of eligible shipments, partitioned by ``period``, and read it back."""
    curated = with_lane(
        with_period(filter_eligible_shipments(shipments, rules))
    ).select(
        "period",
        "lane",
        "vehicle_config",
        "commodity_code",
        "trips",
        "kg",
        "km",
        "paid",
    )
    restate_partitions(repartition_for_write(curated, "period"), table_dir, "period")
    return read_if_exists(curated.sparkSession, table_dir, curated.schema).select(
        curated.columns
    )
