"""Jobs that build and publish the index: latest month, full history, scores and vintages."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit, size

from lanegauge.cluster import materialize
from lanegauge.operators import basket
from lanegauge.operators.bulletin import top_movers
from lanegauge.operators.lanes import (
    collect_distinct_months,
    aggregate_lane_months,
    create_months_df,
)
from lanegauge.operators.scenarios import VINTAGE_KEYS, build_vintage_panels
from lanegauge.rules import IndexRules
from lanegauge.sources.documents import read_documents, write_documents
from lanegauge.sources.extracts import ExtractStore, open_extracts
from lanegauge.sources.partitions import (
    read_if_exists,
    overwrite_partitions,
    restate_partitions,
)

log = logging.getLogger(__name__)

INDEX_COLUMNS = [
    "lane",
    "month_key",
    "rate",
    "change_pct",
    "residual_pct",
    "trips",
    "density",
    "z",
]
SCORE_COLUMNS = ["month_key", "lane", "residual", "past_median", "past_mad", "z"]


def publish_index(
    store: ExtractStore,
    index_dir: str,
    rules: IndexRules = IndexRules(),
    as_of: int | None = None,
) -> DataFrame:
    """Compute the index over the full history and write the latest month's document.

    Scores are stored but never trigger alerts. Months after ``as_of`` are not read, which
    reproduces a past publication. Returns the document, or an empty DataFrame if no lane has
    eligible shipments.

    Raises:
        ValueError: If any row's month is not a valid calendar month.
    """
    store.require_calendar_months(as_of)
    shipments = (
        store.read()
        if as_of is None
        else store.read().filter(col("month_key") <= as_of)
    )
    latest = basket.filter_latest_period(_build_scored_panel(shipments, rules))
    document = materialize(
        basket.build_index_documents(basket.build_lane_snapshot(latest))
    )
    write_documents(document, index_dir)
    _log_movers(document)
    return document


def index_folder(
    spark: SparkSession,
    extract_dir: str,
    index_dir: str,
    rules: IndexRules = IndexRules(),
    as_of: int | None = None,
) -> DataFrame:
    """Run :func:`publish_index` on a folder of extracts.

    Raises:
        FileNotFoundError: If the folder contains no extracts.
    """
    return publish_index(open_extracts(spark, extract_dir), index_dir, rules, as_of)


def build_restated_documents(
    shipments: DataFrame, rules: IndexRules = IndexRules()
) -> DataFrame:
    """Build one document per month, using the current basket selected from the full history."""
    return basket.build_index_documents(
        basket.build_lane_snapshot(_build_scored_panel(shipments, rules))
    )


def publish_history(
    shipments: DataFrame, index_dir: str, rules: IndexRules = IndexRules()
) -> DataFrame:
    """Write the output of :func:`build_restated_documents` and read back all stored documents."""
    write_documents(build_restated_documents(shipments, rules), index_dir)
    return read_documents(shipments.sparkSession, index_dir)


def publish_scores(
    shipments: DataFrame, score_dir: str, rules: IndexRules = IndexRules()
) -> DataFrame:
    """Write all basket scores for later calibration and read them back.

    Each run recomputes the full history, so it overwrites the previous run entirely.
    """
    scored = _build_scored_panel(shipments, rules).filter(
        basket.is_in_basket() & col("has_moves")
    )
    scores = materialize(scored.select(*SCORE_COLUMNS, lit("latest").alias("issue")))
    restate_partitions(scores, score_dir, "issue")
    return read_if_exists(scores.sparkSession, score_dir, scores.schema).drop("issue")


def publish_vintages(
    shipments: DataFrame, vintage_dir: str, rules: IndexRules = IndexRules()
) -> DataFrame:
    """Write the point-in-time index for each month, partitioned by vintage, and read it back."""
    spark = shipments.sparkSession
    vintages = collect_distinct_months(shipments)
    panels = build_vintage_panels(
        aggregate_lane_months(shipments, rules), vintages, rules
    )
    latest = basket.filter_latest_period(
        basket.with_shadow_scores(panels, rules, VINTAGE_KEYS)
    )
    snapshots = basket.build_lane_snapshot(
        latest.filter(basket.is_in_basket()), VINTAGE_KEYS
    )
    # A vintage with no lanes gets a null placeholder row so its partition is still overwritten.
    all_vintages = create_months_df(spark, vintages).toDF(*VINTAGE_KEYS)
    output_df = all_vintages.join(snapshots, list(VINTAGE_KEYS), "left").select(
        *VINTAGE_KEYS, *INDEX_COLUMNS
    )
    overwrite_partitions(output_df, vintage_dir, VINTAGE_KEYS)
    stored_df = read_if_exists(spark, vintage_dir, output_df.schema)
    return stored_df.filter(isnotnull("lane")).select(output_df.columns)


def _build_scored_panel(shipments: DataFrame, rules: IndexRules) -> DataFrame:
    panel = basket.build_basket_panel(aggregate_lane_months(shipments, rules), rules)
    return basket.with_shadow_scores(panel, rules)


def _log_movers(document: DataFrame) -> None:
    summary = document.select(
        "month", "factor_pct", size("lanes"), top_movers(col("lanes"))
    )
    for month, factor_pct, lane_count, movers in summary.collect():
        log.info(
            "Index for %s: %d lanes, market factor %s%%", month, lane_count, factor_pct
        )
        for mover in movers:
            log.info("%s: rate %s, change %s%%, residual %s%%", *mover[:4])
