"""Analysis of archived index documents: standout streaks, rewrite diffs and consistency checks.

Writes are deduplicated to one document per edition and month before any window is applied, so
window size is bounded by the number of months, however often a month was rewritten.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_intersect,
    col,
    count,
    count_if,
    inline,
    inline_outer,
    lag,
    lit,
    log,
    max_by,
    median,
    min_by,
    row_number,
    sort_array,
    struct,
    try_divide,
    when,
)

from lanegauge.functions.months import month_ordinal
from lanegauge.operators.bulletin import standout_lanes
from lanegauge.rules import BulletinRules
from lanegauge.scale.ranking import get_latest_records

DOCUMENT_KEYS = ["edition_id", "month_key"]
# Sort order for deduplication: the latest write of a document takes precedence.
WRITE_ORDER = ["written_at", "doc_id"]

# Maximum error from rounding to one decimal place, plus a margin for floating-point error.
_ROUNDING_TOLERANCE = 0.0501


def get_latest_documents(writes_df: DataFrame, *columns: Column | str) -> DataFrame:
    """Return the given columns from the latest write of each edition and month."""
    return get_latest_records(
        writes_df.select(*DOCUMENT_KEYS, *WRITE_ORDER, *columns),
        DOCUMENT_KEYS,
        WRITE_ORDER,
    )


def find_standout_streaks(
    writes_df: DataFrame, rules: BulletinRules = BulletinRules()
) -> DataFrame:
    """Find runs of two or more consecutive months in which a lane was a standout in an edition."""
    documents_df = get_latest_documents(
        writes_df, standout_lanes(col("lanes"), rules).alias("lanes")
    )
    residual = col("residual_pct")
    standouts_df = documents_df.select(*DOCUMENT_KEYS, inline("lanes")).withColumns(
        {
            "streak": month_ordinal(col("month_key"))
            - row_number().over(_lane_window()),
            "reverses": _previous_calendar_month_value(residual) * residual < 0,
        }
    )
    streaks_df = standouts_df.groupBy("edition_id", "lane", "streak").agg(
        F.min("month_key").alias("first_month"),
        F.max("month_key").alias("last_month"),
        count("*").alias("months"),
        F.max(F.abs(residual)).alias("peak_pct"),
        count_if("reverses").alias("reversals"),
    )
    return streaks_df.filter(col("months") > 1).drop("streak")


def diff_rewritten_documents(writes_df: DataFrame) -> DataFrame:
    """Compare the first and last versions of each document that was written more than once."""
    content = struct("doc_id", "factor_pct", "lanes")
    sort_key = struct(*WRITE_ORDER)
    versions_df = writes_df.groupBy(*DOCUMENT_KEYS).agg(
        count("*").alias("writes"),
        min_by(content, sort_key).alias("first"),
        max_by(content, sort_key).alias("last"),
    )
    new_or_changed_lanes = array_except("last.lanes", "first.lanes")["lane"]
    return versions_df.filter(col("writes") > 1).select(
        *DOCUMENT_KEYS,
        "writes",
        col("first.doc_id").alias("first_doc_id"),
        col("last.doc_id").alias("last_doc_id"),
        (col("last.factor_pct") - col("first.factor_pct")).alias("factor_shift"),
        sort_array(array_except("last.lanes.lane", "first.lanes.lane")).alias(
            "entered"
        ),
        sort_array(array_except("first.lanes.lane", "last.lanes.lane")).alias("exited"),
        sort_array(array_intersect(new_or_changed_lanes, "first.lanes.lane")).alias(
            "changed"
        ),
    )


def check_document_consistency(writes_df: DataFrame) -> DataFrame:
    """Reconcile each document's latest version with its own values and the previous month's.

    ``factor_gap`` is the published factor minus the median lane change. ``unbalanced_lanes``
    counts residuals that do not equal change minus factor. ``restated_lanes`` counts changes that
    are inconsistent with the two published rates, which suggests the earlier month was revised
    after publication. Both counts allow for rounding error.
    """
    documents_df = get_latest_documents(writes_df, "factor_pct", "lanes")
    entries_df = documents_df.select(
        *DOCUMENT_KEYS, "doc_id", "factor_pct", inline_outer("lanes")
    )
    rate = col("rate")
    prev_rate = col("rate_before")
    change = col("change_pct")
    is_unbalanced = (
        F.abs(change - col("factor_pct") - col("residual_pct"))
        > 3 * _ROUNDING_TOLERANCE
    )
    tolerance = _ROUNDING_TOLERANCE * (
        1 + try_divide(lit(100), rate) + try_divide(lit(100), prev_rate)
    )
    is_restated = F.abs(change - 100 * (log(rate) - log(prev_rate))) > tolerance
    return (
        entries_df.withColumn("rate_before", _previous_calendar_month_value(rate))
        .groupBy(*DOCUMENT_KEYS, "doc_id")
        .agg(
            count("lane").alias("lanes"),
            (F.max("factor_pct") - median(change)).alias("factor_gap"),
            count_if(is_unbalanced).alias("unbalanced_lanes"),
            count_if(is_restated).alias("restated_lanes"),
        )
    )


def _lane_window() -> WindowSpec:
    return Window.partitionBy("edition_id", "lane").orderBy("month_key")


def _previous_calendar_month_value(value: Column) -> Column:
    """Return the lane's value in the edition's previous calendar month, or null if unpublished."""
    ordinal = month_ordinal(col("month_key"))
    is_consecutive = lag(ordinal).over(_lane_window()) == ordinal - 1
    return when(is_consecutive, lag(value).over(_lane_window()))
