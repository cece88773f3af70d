"""Monthly extracts: typed Parquet copies of the workbooks, read by all downstream jobs."""

from collections.abc import Collection
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit

from lanegauge.schema import SHIPMENT_COLUMNS, SHIPMENT_SCHEMA
from lanegauge.sources.files import compute_folder_sizes
from lanegauge.sources.foreign import read_external_extracts
from lanegauge.sources.partitions import (
    repartition_for_write,
    partition_folder,
    list_partition_values,
    overwrite_partitions,
    restate_partitions,
)
from lanegauge.sources.paths import (
    count_names,
    escape_glob,
    exists,
    is_file,
    size_in_bytes,
    touch,
)
from lanegauge.sources.small_partitions import (
    read_small_partitions,
    overwrite_small_partitions,
)

_SALVAGED_MARKER = "_salvaged"


class ExtractStore:
    """A store of monthly extracts, partitioned as ``month=<yyyyMM>``, each with all 17 columns.

    A partition becomes visible only once it is complete, so the directory names alone identify the
    loaded months, and a filter on ``month_key`` prunes all other partitions.

    A store may extend a read-only history of older shipments, which is never copied or modified.
    The history defaults to any extracts that an external tool wrote to the directory. A month's
    partition takes precedence over the same month in the history.
    """

    def __init__(
        self, spark: SparkSession, path: str, history: DataFrame | None = None
    ) -> None:
        self.spark = spark
        self.path = path
        if history is not None:
            self.history = history

    @cached_property
    def history(self) -> DataFrame | None:
        """The historical shipments that the store extends, if any."""
        external_count = count_names(self.spark, self.path, "[!._]*") - len(
            self._folder_months()
        )
        if external_count or is_file(self.spark, self.path):
            return read_external_extracts(self.spark, self.path, own_prefix="month=")
        return None

    def months(self) -> list[int]:
        """Return the stored months in ascending order."""
        return sorted((self._history_months - {None}) | self._folder_months())

    def require_calendar_months(self, up_to: int | None = None) -> None:
        """Raise a ValueError listing the data to remove if a stored month is not a valid yyyyMM."""
        month_keys = [key for key in self.months() if up_to is None or key <= up_to]
        invalid_keys = [
            key for key in month_keys if not (0 < key < 10**6 and 1 <= key % 100 <= 12)
        ]
        partition_months = self._folder_months()
        invalid_locations = [
            (
                f"{self.path}/month={key}"
                if key in partition_months
                else f"the rows whose month is {key}"
            )
            for key in [*invalid_keys, *(self._history_months & {None})]
        ]
        if invalid_locations:
            raise ValueError(
                f"Some extracts have no yyyyMM month. Remove {', '.join(invalid_locations)}, "
                "along with any copy in another store and the workbook behind it"
            )

    def read(self, months: Collection[int] | None = None) -> DataFrame:
        """Read all shipments, or only those of the given months."""
        partition_months = self._folder_months()
        month_col = col("month_key")
        selected_months = (
            partition_months if months is None else partition_months & set(months)
        )
        paths = [
            escape_glob(f"{self.path}/month={key}") for key in sorted(selected_months)
        ]
        reader = self.spark.read.schema(f"{SHIPMENT_SCHEMA}, month bigint")
        scan_df = (reader.option("basePath", self.path) if paths else reader).parquet(
            *paths
        )
        stored_df = scan_df.withColumn("month_key", col("month")).select(
            SHIPMENT_COLUMNS
        )
        if self.history is None:
            return stored_df
        history_filter = (
            ~month_col.isin(*partition_months)
            if months is None
            else month_col.isin(*set(months) - partition_months)
        )
        return stored_df.unionByName(
            self.history.select(SHIPMENT_COLUMNS).filter(history_filter)
        )

    def write(self, shipments: DataFrame, in_month_order: bool = False) -> None:
        """Overwrite every month present in ``shipments``, leaving other months unchanged.

        Unless the rows are already clustered by month (``in_month_order``), they are repartitioned
        first. Otherwise every task would write a file for every month.
        """
        write_extracts(
            (
                shipments
                if in_month_order
                else repartition_for_write(shipments, "month_key")
            ),
            self.path,
        )

    def write_salvaged(self, shipments: DataFrame, months: Collection[int]) -> None:
        """Overwrite the given months, even those with no rows, and mark them as incomplete."""
        restate_partitions(_with_month_partition(shipments), self.path, "month", months)
        for key in self._folder_months() & set(months):
            touch(self.spark, f"{self.path}/month={key}/{_SALVAGED_MARKER}")

    def is_salvaged(self, month_key: int) -> bool:
        """Return whether the month was last written by :meth:`write_salvaged`."""
        return exists(self.spark, f"{self.path}/month={month_key}/{_SALVAGED_MARKER}")

    def extract_bytes(self, month_key: int) -> int:
        """Return the size in bytes of an existing month partition."""
        return size_in_bytes(self.spark, f"{self.path}/month={month_key}")

    def sibling(self, path: str) -> "ExtractStore":
        """Return a store at another path that shares this history and its cached set of months."""
        store = ExtractStore(self.spark, path, self.history)
        store._history_months = self._history_months
        return store

    @cached_property
    def _history_months(self) -> set[int | None]:
        if self.history is None:
            return set()
        return {
            row.month_key
            for row in self.history.select("month_key").distinct().collect()
        }

    def _folder_months(self) -> set[int]:
        partition_values = list_partition_values(self.spark, self.path, "month")
        return {int(value) for value in partition_values if value.isdecimal()}


def open_extracts(spark: SparkSession, path: str) -> ExtractStore:
    """Open existing extracts as a store, regardless of their layout or column naming convention.

    Raises:
        FileNotFoundError: If there are no extracts.
        ValueError: If a file has neither our column names nor the registry's.
    """
    store = ExtractStore(spark, path)
    if store.history is None and not store.months():
        raise FileNotFoundError(f"No extracts in {path}")
    return store


def read_extracts(spark: SparkSession, path: str) -> DataFrame:
    """Read all shipments from the store returned by :func:`open_extracts`."""
    return open_extracts(spark, path).read()


def write_extracts(shipments: DataFrame, path: str) -> None:
    """Write one extract per month.

    There is no shuffle: each task writes its own rows, so no month is bottlenecked on one task.
    """
    overwrite_partitions(_with_month_partition(shipments), path, ["month"])


def write_stores(shipments: DataFrame, path: str) -> None:
    """Write one extract per ``folder`` and month, in a store under ``folder=<name>``.

    Each extract comes from a single workbook, which bounds the number of rows its task writes.
    """
    overwrite_small_partitions(
        _with_month_partition(shipments, "folder"), path, ["folder", "month"]
    )


def read_stores(spark: SparkSession, path: str) -> DataFrame:
    """Read the shipments of all stores under ``folder=<name>``, including the ``folder`` column."""
    scan_df = read_small_partitions(
        spark, path, SHIPMENT_SCHEMA, "folder string, month bigint"
    )
    return scan_df.withColumn("month_key", col("month")).drop("month")


def with_extract_size(files: DataFrame, path: str) -> DataFrame:
    """Add the ``size`` of the extract for each row's ``folder`` and ``month_key``, if it exists.

    Only the referenced extracts are listed, regardless of how many others exist under ``path``.
    """
    store_dir = partition_folder("folder", col("folder"))
    extract_paths_df = files.withColumn(
        "extract", concat(store_dir, lit("/month="), "month_key")
    )
    sizes_df = compute_folder_sizes(extract_paths_df.select("extract"), path).toDF(
        "extract", "size"
    )
    return extract_paths_df.join(sizes_df, "extract", "left").drop("extract")


def _with_month_partition(
    shipments: DataFrame, *parent_partition_cols: str
) -> DataFrame:
    return shipments.select(
        *SHIPMENT_COLUMNS, *parent_partition_cols, col("month_key").alias("month")
    )
