"""Validation checks for monthly files, evaluated for all files in a single aggregation."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    get,
    inline,
    isnull,
    lit,
    size,
    sort_array,
    struct,
    try_sum,
    when,
    zeroifnull,
)

from lanegauge.functions.cells import to_bigint
from lanegauge.operators.row_checks import (
    CELL_CHECKS,
    WRONG_MONTH,
    first_failed_check,
    with_error_columns,
)
from lanegauge.rules import IngestRules
from lanegauge.schema import COMMODITY, MONTH, REQUIRED_HEADERS, TRIPS
from lanegauge.sources.landing import Landing, has_valid_file_name

LOADED = "loaded"
REJECTED = "rejected"
NOT_TRIED = "not_tried"
ALREADY_LOADED = "already_loaded"
SKIPPED = "skipped"

UNREADABLE = "unreadable"
MISSING_COLUMNS = "missing_columns"
TOO_FEW_ROWS = "too_few_rows"

# Validation result columns that describe a file's first sheet.
FILE_METRICS = [
    "row_count",
    "bad_columns",
    "months_found",
    "undated_rows",
    "unlabelled_share",
]


def column_difference(headers: Column, other_headers: Column) -> Column:
    """Return the sorted, distinct names in ``headers`` that are not in ``other_headers``."""
    return sort_array(array_except(headers, other_headers))


def missing_required_headers() -> Column:
    """Return the required column names missing from a file's ``header``."""
    return column_difference(lit(REQUIRED_HEADERS), coalesce("header", array()))


def build_check_report(
    landing: Landing, rules: IngestRules = IngestRules()
) -> DataFrame:
    """Return one row per validly named file and check, with the observed value and outcome."""

    def build_result(
        name: str, header: str, observed: Column, outcome: Column | None = None
    ) -> Column:
        outcome = when(observed > 0, "fail") if outcome is None else outcome
        return struct(
            lit(name).alias("check_name"),
            lit(header).alias("column_name"),
            observed.cast("double").alias("observed"),
            outcome.otherwise("pass").alias("outcome"),
        )

    checks_by_alias = {f"offences_{check.turn}": check for check in CELL_CHECKS}
    failure_counts = [
        count_if(check.failed()).alias(name) for name, check in checks_by_alias.items()
    ]
    files = _compute_file_metrics(landing, *failure_counts).fillna(
        0, list(checks_by_alias)
    )

    missing_flags = {
        name: array_contains("absent", name).cast("int") for name in REQUIRED_HEADERS
    }
    row_count = col("row_count")
    unlabelled_share = col("unlabelled_share")
    results = array(
        *[
            build_result(MISSING_COLUMNS, header, flag)
            for header, flag in missing_flags.items()
        ],
        build_result(
            TOO_FEW_ROWS, "*", row_count, when(row_count < rules.min_rows, "fail")
        ),
        *[
            build_result(check.problem, check.field.header, col(name))
            for name, check in checks_by_alias.items()
        ],
        build_result(
            "null_rate",
            COMMODITY.header,
            unlabelled_share,
            when(_exceeds_unlabelled_limit(rules), "warn"),
        ),
    )
    return files.select("file_id", inline(results))


def validate_files(landing: Landing, rules: IngestRules = IngestRules()) -> DataFrame:
    """Validate each file with a valid name independently, reporting its first failed check."""
    files = _compute_file_metrics(
        landing,
        F.min(first_failed_check()).alias("turn"),
        # Use try_sum so that an overflow in one file does not abort validation of the others.
        try_sum(zeroifnull(to_bigint(col(TRIPS.cell)))).alias("trips"),
        sort_array(collect_set(MONTH.cell)).alias("months_found"),
        count_if(isnull(MONTH.cell)).alias("undated_rows"),
    )
    cell_error = get(lit([check.problem for check in CELL_CHECKS]), "turn")
    failed_header = get(lit([check.field.header for check in CELL_CHECKS]), "turn")
    reason = (
        when(~col("readable"), UNREADABLE)
        .when(size("absent") > 0, MISSING_COLUMNS)
        .when(col("row_count") < rules.min_rows, TOO_FEW_ROWS)
        .otherwise(cell_error)
    )
    bad_columns = (
        when(col("reason") == MISSING_COLUMNS, col("absent"))
        .when(
            (col("reason") == cell_error) & (cell_error != WRONG_MONTH),
            array(failed_header),
        )
        .otherwise(array())
    )
    is_valid = isnull("reason")
    return files.withColumn("reason", reason).select(
        "file_id",
        "folder",
        "file_name",
        "month_key",
        is_valid.alias("valid"),
        "reason",
        bad_columns.alias("bad_columns"),
        "row_count",
        coalesce("months_found", array()).alias("months_found"),
        zeroifnull("undated_rows").alias("undated_rows"),
        "unlabelled_share",
        when(col("row_count") > 0, col("trips")).otherwise(0).alias("trips"),
        (is_valid & _exceeds_unlabelled_limit(rules)).alias("warned"),
    )


def with_load_status(
    validation_results: DataFrame, stop_at_failure: bool = True
) -> DataFrame:
    """Add each validated file's load ``status``, taking each folder's months in order.

    By default an invalid file blocks the folder's later months, which prevents a gap in the
    history that the index would silently span. A folder has at most one validated file per month.
    """
    file_status = when(col("valid"), LOADED).otherwise(REJECTED)
    if not stop_at_failure:
        return validation_results.withColumn("status", file_status)
    failed_month = when(~col("valid"), col("month_key"))
    is_blocked = col("month_key") > F.min(failed_month).over(
        Window.partitionBy("folder")
    )
    statuses = validation_results.withColumn(
        "status", when(is_blocked, NOT_TRIED).otherwise(file_status)
    )
    return statuses.withColumn("reason", when(col("status") == REJECTED, col("reason")))


def _compute_file_metrics(landing: Landing, *extra_aggs: Column) -> DataFrame:
    """Aggregate row quality metrics for each validly named file, including files with no rows."""
    metrics = (
        with_error_columns(landing.rows)
        .groupBy("file_id")
        .agg(
            count("*").alias("row_count"),
            (count_if(isnull(COMMODITY.cell)) / count("*")).alias("unlabelled_share"),
            *extra_aggs,
        )
    )
    return (
        landing.files.filter(has_valid_file_name())
        .withColumn("absent", missing_required_headers())
        .join(metrics, "file_id", "left")
        .fillna(0, ["row_count", "unlabelled_share"])
    )


def _exceeds_unlabelled_limit(rules: IngestRules) -> Column:
    return col("unlabelled_share") > rules.max_unlabelled_share
