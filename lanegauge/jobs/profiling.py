"""Profile the workbooks in raw folders before ingestion."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lanegauge.cluster import materialize, scratch_tables
from lanegauge.functions.cells import is_registry_workbook
from lanegauge.operators.file_profiles import (
    compute_folder_row_count_stats,
    detect_schema_drift,
    profile_workbook_contents,
)
from lanegauge.sources.files import list_files, read_files


class FolderProfile(NamedTuple):
    """Profiling results for the workbooks under a folder.

    Attributes:
        files: Each workbook's size, header and schema drift from the first workbook in its folder.
        folders: The minimum, maximum and typical row count of each non-empty folder.
    """

    files: DataFrame
    folders: DataFrame


def profile_folder(spark: SparkSession, raw_dir: str) -> FolderProfile:
    """Profile each workbook under ``raw_dir`` in one pass, including duplicate downloads."""
    with scratch_tables(spark) as scratch:
        listing = list_files(spark, raw_dir, scratch, hidden=True)
        workbooks = listing.filter(is_registry_workbook(col("file_name")))
        file_profiles = detect_schema_drift(
            profile_workbook_contents(read_files(workbooks, raw_dir))
        )
        return FolderProfile(
            file_profiles,
            materialize(compute_folder_row_count_stats(file_profiles, listing)),
        )
