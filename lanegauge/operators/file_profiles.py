"""Profile the names, row counts, headers and months of landed files before loading."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    floor,
    median,
    min_by,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from lanegauge.cluster import materialize
from lanegauge.functions.cells import is_registry_workbook
from lanegauge.functions.months import is_valid_month_key, missing_months
from lanegauge.operators.file_checks import column_difference
from lanegauge.scale.quantiles import compute_exact_quantiles
from lanegauge.scale.skew import join_lookup
from lanegauge.schema import RAW_COLUMNS
from lanegauge.sources.landing import has_valid_file_name, with_file_month
from lanegauge.sources.workbooks import read_workbooks


def profile_workbook_contents(workbooks: DataFrame) -> DataFrame:
    """Replace ``content`` with ``readable``, ``header``, ``row_count`` and ``column_count``."""
    metadata = read_workbooks(workbooks, with_rows=False).drop("row_no", *RAW_COLUMNS)
    return metadata.withColumn("column_count", array_size("header"))


def profile_files(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Add ``row_count`` and ``column_count`` to every decoded file, regardless of its name."""
    row_counts = rows.groupBy("file_id").agg(count("*").alias("row_count"))
    return (
        files.withColumn("header", coalesce(array_compact("header"), array()))
        .withColumn("column_count", array_size("header"))
        .join(row_counts, "file_id", "left")
        .fillna(0, ["row_count"])
    )


def detect_schema_drift(profiles: DataFrame, folder_col: str = "folder") -> DataFrame:
    """Add ``missing_columns`` and ``extra_columns`` relative to each folder's baseline header.

    The baseline comes from the first readable file by name, preferring registry workbooks.
    """
    profiles = materialize(profiles)
    baseline_order = struct(~is_registry_workbook(col("file_name")), "file_name")
    first_header = min_by("header", baseline_order).alias("baseline")
    baselines = profiles.filter("readable").groupBy(folder_col).agg(first_header)
    header = col("header")
    baseline = col("baseline")
    drift_columns = {
        "missing_columns": column_difference(baseline, header),
        "extra_columns": column_difference(header, baseline),
    }
    return (
        join_lookup(profiles, baselines, [folder_col], "left")
        .withColumns(drift_columns)
        .drop("baseline")
    )


def compute_row_count_stats(profiles: DataFrame) -> DataFrame:
    """Compute one folder's min, max and median monthly row count; ties go to the earliest month."""
    return profiles.filter(has_valid_file_name()).agg(
        *_row_count_aggregates("month_key", "month"),
        floor(median("row_count")).alias("median_rows"),
    )


def compute_folder_row_count_stats(
    profiles: DataFrame, listing: DataFrame
) -> DataFrame:
    """Compute the min, max and median row count of the readable workbooks in each listed folder.

    Ties go to the first file by name. A folder without a readable workbook has null statistics.
    """
    readable = profiles.filter("readable")
    min_max_aggs = _row_count_aggregates("file_name", "file")
    stats = compute_exact_quantiles(
        readable, ["folder"], "row_count", {"median": 0.5}, min_max_aggs
    )
    combined = listing.select("folder").unionByName(profiles, allowMissingColumns=True)
    folders = combined.groupBy("folder").agg(
        count_if(~col("readable")).alias("unreadable")
    )
    return folders.join(stats, "folder", "left").select(
        "folder",
        zeroifnull("files").alias("files"),
        *["unreadable", "min_rows", "min_file", "max_rows", "max_file"],
        floor("median").alias("median_rows"),
    )


def count_rows_by_file_month(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Count each file's rows by raw month value, and compare it with the month in the file name."""
    month_counts = materialize(
        rows.groupBy("file_id", "mes").agg(count("*").alias("row_count"))
    )
    file_totals = month_counts.groupBy("file_id").agg(
        F.sum("row_count").alias("file_rows")
    )
    file_metadata = file_totals.join(
        with_file_month(files).select("file_id", "file_month"), "file_id"
    )
    row_month = col("mes")
    file_month = col("file_month")
    relation = (
        when(~has_valid_file_name(), "unnamed")
        .when(
            row_month.isNull() | ~row_month.rlike(r"\A[0-9]{4}(0[1-9]|1[0-2])\z"),
            "invalid",
        )
        .when(row_month == file_month, "same")
        .when(row_month < file_month, "earlier")
        .otherwise("later")
    )
    return join_lookup(month_counts, file_metadata, ["file_id"]).select(
        "file_id",
        "mes",
        "row_count",
        (col("row_count") / col("file_rows")).alias("share"),
        relation.alias("relation"),
    )


def summarise_folders(files: DataFrame, folder_col: str = "folder") -> DataFrame:
    """Summarise each folder using only its file names and landing times."""
    month = col("month_key")
    parsed_files = with_file_month(files.select(folder_col, "file_name", "landed_at"))
    has_valid_month = is_valid_month_key(month)

    # A folder has at most one validly named file per month, which bounds the window partition size.
    later_months = Window.partitionBy(folder_col).orderBy(month.desc())
    is_late = col("landed_at") > F.min("landed_at").over(later_months)
    monthly_files = parsed_files.filter(has_valid_month).select(
        folder_col, "month_key", is_late.alias("late")
    )
    misnamed_files = parsed_files.filter(~has_valid_month).select(
        folder_col, "file_name"
    )
    return (
        monthly_files.unionByName(misnamed_files, allowMissingColumns=True)
        .groupBy(folder_col)
        .agg(
            count(month).alias("months"),
            F.min(month).alias("first_month"),
            F.max(month).alias("last_month"),
            missing_months(collect_list(month)).alias("missing_months"),
            sort_array(collect_list(when(col("late"), month))).alias("late_months"),
            sort_array(collect_list("file_name")).alias("stray_names"),
        )
    )


def _row_count_aggregates(label_col: str, suffix: str) -> list[Column]:
    """Return aggregates for the file count and min/max row counts with their first ``label_col``."""
    row_count = col("row_count")
    return [
        count("*").alias("files"),
        F.min(row_count).alias("min_rows"),
        min_by(label_col, struct(row_count, label_col)).alias(f"min_{suffix}"),
        F.max(row_count).alias("max_rows"),
        min_by(label_col, struct(-row_count, label_col)).alias(f"max_{suffix}"),
    ]
