"""Data repair jobs: reload corrected months, quarantine invalid rows and backfill blank labels."""

import logging
from contextlib import nullcontext

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from lanegauge.cluster import materialize
from lanegauge.operators.audits import compute_monthly_totals
from lanegauge.operators.file_checks import validate_files
from lanegauge.operators.lanes import collect_distinct_months
from lanegauge.operators.names import (
    build_commodity_label_lookup,
    fill_commodity_labels,
)
from lanegauge.operators.row_checks import (
    filter_invalid_rows,
    filter_valid_rows,
    cast_to_shipment_schema,
)
from lanegauge.rules import IngestRules
from lanegauge.sources.extracts import ExtractStore
from lanegauge.sources.landing import Landing, has_valid_file_name
from lanegauge.sources.partitions import (
    repartition_for_write,
    read_if_exists,
    overwrite_partitions,
    restate_partitions,
    unsorted_writes,
)

log = logging.getLogger(__name__)

_JOURNAL_SCHEMA = "month_key bigint, rows_before bigint, paid_before double"


def validate_landing_files(
    landing: Landing, rules: IngestRules
) -> tuple[dict[int, object], list[int]]:
    """Validate one folder and return the valid file IDs by month and the invalid files' months."""
    file_id_by_month, rejected_months = {}, []
    results = validate_files(landing, rules).select(
        "month_key", "file_id", "file_name", "reason"
    )
    for month_key, file_id, file_name, reason in results.collect():
        if reason is None:
            file_id_by_month[month_key] = file_id
        else:
            rejected_months.append(month_key)
            log.warning("Refused %s: %s", file_name, reason)
    return file_id_by_month, rejected_months


def reload_months(
    landing: Landing, store: ExtractStore, rules: IngestRules = IngestRules()
) -> DataFrame:
    """Overwrite each stored month that was downloaded again, if its file passes validation.

    Returns every stored month with its ``action``, plus its row count and pesos paid before and
    after the reload.

    Replacing a month is not atomic: it is a delete followed by a rename. Months are recorded in a
    write-ahead journal first, so a month left missing by a crash between the two steps still counts
    as stored and is restored by the next run. Its action is 'lost' until a valid file restores it.
    """

    def compute_totals(shipments: DataFrame, suffix: str) -> DataFrame:
        totals = compute_monthly_totals(shipments).select(
            "month_key", "row_count", "paid"
        )
        return materialize(totals.toDF("month_key", f"rows_{suffix}", f"paid_{suffix}"))

    month = col("month_key")
    journal_dir = f"{store.path}/_reloading"
    stored_months = store.months()
    journal = read_if_exists(store.spark, f"{journal_dir}/run=last", _JOURNAL_SCHEMA)
    totals_before = compute_totals(store.read(), "before").union(
        materialize(journal.filter(~month.isin(stored_months)))
    )
    file_id_by_month, rejected_months = validate_landing_files(
        landing.only(month.isin(collect_distinct_months(totals_before))), rules
    )
    if file_id_by_month:
        journal_entries = totals_before.filter(
            month.isin(*file_id_by_month) | ~month.isin(stored_months)
        )
        overwrite_partitions(
            journal_entries.withColumn("run", lit("last")), journal_dir, ["run"]
        )
        store.write(
            cast_to_shipment_schema(landing.rows_of(file_id_by_month.values())),
            in_month_order=True,
        )
    totals_after = compute_totals(store.read(file_id_by_month), "after")

    def coalesce_after_total(metric: str) -> Column:
        unchanged_total = when(month.isin(stored_months), col(f"{metric}_before"))
        return coalesce(f"{metric}_after", unchanged_total, lit(0)).alias(
            f"{metric}_after"
        )

    action = (
        when(month.isin(*file_id_by_month), "replaced")
        .when(~month.isin(stored_months), "lost")
        .when(month.isin(rejected_months), "refused")
        .otherwise("untouched")
    )
    return totals_before.join(totals_after, "month_key", "left").select(
        "month_key",
        action.alias("action"),
        "rows_before",
        coalesce_after_total("rows"),
        "paid_before",
        coalesce_after_total("paid"),
    )


def load_with_quarantine(
    landing: Landing, store: ExtractStore, quarantine_dir: str, replace: bool = False
) -> DataFrame:
    """Load the valid rows of each validly named file and quarantine the invalid rows unchanged.

    Both outputs are partitioned by month and overwritten for every processed month, even when the
    result is empty. Fully loaded months are skipped unless ``replace`` is set. Returns the
    quarantine table read back from storage, with each row's ``problems``.
    """
    months = set(collect_distinct_months(landing.files.filter(has_valid_file_name())))
    complete_months = {
        month for month in months & set(store.months()) if not store.is_salvaged(month)
    }
    if complete_months and not replace:
        log.warning(
            "Left alone the months that are already stored whole: %s",
            sorted(complete_months),
        )
        months -= complete_months
    rows = landing.only(col("month_key").isin(months)).rows
    invalid_rows = filter_invalid_rows(rows.drop("folder"))
    restate_partitions(
        invalid_rows, quarantine_dir, "file_month", [f"{key:06d}" for key in months]
    )
    store.write_salvaged(cast_to_shipment_schema(filter_valid_rows(rows)), months)
    return read_if_exists(store.spark, quarantine_dir, invalid_rows.schema)


def repair_labels(shipments: DataFrame, target: ExtractStore) -> DataFrame:
    """Write all shipments with blank commodity labels filled; return the code-to-label lookup."""
    labels = materialize(build_commodity_label_lookup(shipments))
    filled_df = fill_commodity_labels(shipments, labels)
    partitioned_df = repartition_for_write(
        filled_df, "month_key", laid_out_like=shipments
    )
    # Without a shuffle, each write task receives a whole input split, which is too large to sort.
    with (
        unsorted_writes(target.spark) if partitioned_df is filled_df else nullcontext()
    ):
        target.write(partitioned_df, in_month_order=True)
    return labels
