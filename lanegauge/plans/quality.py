"""Read-only data quality queries that validate landed files and audit stored shipments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lanegauge.functions.cells import is_registry_workbook
from lanegauge.operators import audits, file_checks, file_profiles, names, outliers
from lanegauge.plans import inputs
from lanegauge.rules import IngestRules, OutlierRules
from lanegauge.sources.tables import read_table


def discover_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each regional folder's usable, missing and late months and unrecognised files."""
    return file_profiles.summarise_folders(
        read_table(spark, data_dir, "workbooks"), "folder_id"
    )


def profile_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each workbook's size, header and schema drift from the first workbook in its folder."""
    workbooks_df = inputs.load_workbooks(spark, data_dir).filter(
        is_registry_workbook(col("file_name"))
    )
    profiles_df = file_profiles.profile_workbook_contents(
        workbooks_df.drop("landed_at")
    )
    return file_profiles.detect_schema_drift(profiles_df, "folder_id").select(
        "workbook_id",
        "folder_id",
        "readable",
        "row_count",
        "column_count",
        "header",
        "missing_columns",
        "extra_columns",
    )


def drop_check_report(
    spark: SparkSession, data_dir: str, rules: IngestRules = inputs.SMALL_FILE_RULES
) -> DataFrame:
    """Report every check's observed value per landed file, so all failures can be fixed at once."""
    return file_checks.build_check_report(inputs.load_landing(spark, data_dir), rules)


def drop_verdicts(
    spark: SparkSession, data_dir: str, rules: IngestRules = inputs.SMALL_FILE_RULES
) -> DataFrame:
    """Dry-run the ingest, returning each landed file's validation result and first failed check."""
    results_df = file_checks.validate_files(inputs.load_landing(spark, data_dir), rules)
    return results_df.select(
        "file_id", "month_key", "valid", "reason", "bad_columns", "row_count", "warned"
    )


def drop_month_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per landed file and month, to distinguish late rows from a wrong download."""
    files_df, rows_df = (
        read_table(spark, data_dir, name) for name in ("drop_files", "drop_rows")
    )
    return file_profiles.count_rows_by_file_month(files_df, rows_df)


def drop_row_count_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum, maximum and median row count of the landed monthly files."""
    landing = inputs.load_landing(spark, data_dir)
    return file_profiles.compute_row_count_stats(
        file_profiles.profile_files(landing.files, landing.rows)
    )


def drop_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each landed file's size and its missing or extra columns versus the first download."""
    files_df = inputs.load_landing(spark, data_dir).files
    rows_df = read_table(spark, data_dir, "drop_rows")
    return file_profiles.detect_schema_drift(
        file_profiles.profile_files(files_df, rows_df)
    ).select(
        "file_id",
        "month_key",
        "row_count",
        "column_count",
        "missing_columns",
        "extra_columns",
    )


def month_reconciliation(
    spark: SparkSession, data_dir: str, rules: IngestRules = inputs.SMALL_FILE_RULES
) -> DataFrame:
    """Reconcile the landed, stored and published months and return the next step for each."""
    landing = inputs.load_landing(spark, data_dir)
    shipments_df = inputs.shipments(spark, data_dir)
    published_df = read_table(spark, data_dir, "published_months")
    return audits.reconcile_months(landing, shipments_df, published_df, rules)


def revision_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff re-downloaded months against the store to find the rows that the registry changed."""
    return audits.diff_landing_against_store(
        inputs.load_landing(spark, data_dir), inputs.store(spark, data_dir)
    )


def store_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size and date range of the stored history and any missing calendar months."""
    return audits.coverage(inputs.shipments(spark, data_dir))


def monthly_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each stored column by month: null, zero and distinct counts, and value range."""
    return audits.profile_columns(inputs.shipments(spark, data_dir))


def repeated_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each month's exact duplicate rows and the trips and pesos they account for."""
    return audits.summarise_duplicates(inputs.shipments(spark, data_dir))


def repeat_rate_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare rates before and after deduplication for each lane-month with duplicate rows."""
    return audits.measure_duplicate_impact(inputs.shipments(spark, data_dir))


def eligibility_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total the rows, trips and pesos that each eligibility filter removes per month."""
    return audits.build_eligibility_funnel(inputs.shipments(spark, data_dir))


def town_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find town codes with several spellings and names shared by several codes.

    Lanes are keyed by name, so these conflicts split or merge lanes.
    """
    towns_df = read_table(spark, data_dir, "towns")
    return names.find_name_conflicts(inputs.shipments(spark, data_dir), towns_df)


def place_name_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map all spellings of each town to one canonical name."""
    return names.resolve_place_names(inputs.shipments(spark, data_dir))


def row_rate_outliers(
    spark: SparkSession, data_dir: str, rules: OutlierRules = OutlierRules()
) -> DataFrame:
    """Return outlier rows, such as mistyped prices, that distort their lane's monthly rate."""
    return outliers.flag_outliers(inputs.rows(spark, data_dir), rules)


def clipped_lane_rates(
    spark: SparkSession, data_dir: str, rules: OutlierRules = OutlierRules()
) -> DataFrame:
    """Remove outliers iteratively until none remain and return lane-month rates before and after."""
    return outliers.clip_outliers(inputs.rows(spark, data_dir), rules)
