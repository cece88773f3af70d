"""Landed monthly files and their unvalidated rows, read from either tables or workbooks."""

from collections.abc import Collection
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit, when

from lanegauge.cluster import Materializer
from lanegauge.functions.cells import named_month
from lanegauge.schema import RAW_COLUMNS
from lanegauge.sources.files import TOP_FOLDER, list_files, read_files
from lanegauge.sources.workbooks import is_workbook_summary, read_workbooks


def with_file_month(files: DataFrame) -> DataFrame:
    """Add the month parsed from each file name: ``file_month`` as text, ``month_key`` as a number.

    Both are null unless the name is valid, meaning it exactly matches the registry's convention.
    """
    file_month = named_month(col("file_name"))
    return files.withColumns(
        {"file_month": file_month, "month_key": file_month.cast("bigint")}
    )


def has_valid_file_name() -> Column:
    """Return a predicate for files whose name :func:`with_file_month` parsed a month from."""
    return col("file_month").isNotNull()


def list_landing_files(
    spark: SparkSession,
    raw_dir: str,
    scratch: Materializer,
    descend: Column | None = None,
) -> DataFrame:
    """List all files in a landing directory, with the month parsed from each valid file name."""
    return with_file_month(
        list_files(spark, raw_dir, scratch, hidden=True, descend=descend)
    )


@dataclass(frozen=True)
class Landing:
    """Landed files awaiting validation and loading.

    File names are unique within a directory, so each has at most one validly named file per month.
    This bounds the size of any broadcast or collect over a single directory's files.

    Attributes:
        files: ``file_id``, ``folder``, ``file_name``, ``file_month``, ``month_key``, ``readable``
            and ``header``, one row per file.
        rows: ``file_id``, ``folder``, ``file_month``, ``row_id`` and the text cells of every data
            row in the validly named files.
    """

    files: DataFrame
    rows: DataFrame

    @classmethod
    def from_tables(cls, files: DataFrame, rows: DataFrame) -> Self:
        """Build a landing from one directory's already decoded file and row tables."""
        files = with_file_month(files).withColumns(
            {"folder": lit(TOP_FOLDER), "readable": lit(True)}
        )
        valid_files_df = files.filter(has_valid_file_name()).select(
            "file_id", "folder", "file_month"
        )
        return cls(files, rows.join(broadcast(valid_files_df), "file_id"))

    @classmethod
    def from_workbooks(cls, workbooks: DataFrame, scratch: Materializer) -> Self:
        """Decode workbooks given as ``file_id``, ``folder``, ``file_name`` and ``content``.

        The content of files with invalid names is not parsed. The decoded rows are materialized in
        a ``scratch`` table, so the landing is valid only for that table's lifetime.
        """
        workbooks_df = with_file_month(
            workbooks.select("file_id", "folder", "file_name", "content")
        )
        content = when(has_valid_file_name(), col("content")).otherwise(lit(b""))
        records_df = scratch(
            read_workbooks(workbooks_df.withColumn("content", content))
        )
        files_df = records_df.filter(is_workbook_summary()).drop(
            "row_no", "row_count", *RAW_COLUMNS
        )
        rows_df = records_df.filter(~is_workbook_summary()).select(
            "file_id",
            "folder",
            "file_month",
            col("row_no").alias("row_id"),
            *RAW_COLUMNS
        )
        return cls(files_df, rows_df)

    @classmethod
    def from_folder(
        cls,
        spark: SparkSession,
        raw_dir: str,
        scratch: Materializer,
        skip_months: Collection[int] = (),
    ) -> Self:
        """Read a directory's top-level workbooks. Those in ``skip_months`` are listed, not read."""
        listing_df = list_landing_files(spark, raw_dir, scratch, descend=lit(False))
        should_read = has_valid_file_name() & ~col("month_key").isin(*skip_months)
        decoded = cls.from_workbooks(
            read_files(listing_df.filter(should_read), raw_dir), scratch
        )
        skipped_df = listing_df.filter(~should_read).drop("size", "landed_at")
        return cls(
            decoded.files.unionByName(skipped_df, allowMissingColumns=True),
            decoded.rows,
        )

    def only(self, condition: Column) -> "Landing":
        """Filter one directory's validly named files by a condition, and scan only their rows."""
        files_df = self.files.filter(has_valid_file_name() & condition)
        file_ids = [row.file_id for row in files_df.select("file_id").collect()]
        return Landing(files_df, self.rows_of(file_ids))

    def rows_of(self, file_ids: Collection[object]) -> DataFrame:
        """Return the rows of a small set of files, using a filter that is pushed down to the scan."""
        return self.rows.filter(col("file_id").isin(*file_ids))
