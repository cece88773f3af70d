"""Upserts into a plain partitioned Parquet table."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from lanegauge.cluster import materialize
from lanegauge.scale.ranking import get_latest_records
from lanegauge.sources.partitions import read_if_exists, overwrite_partitions
from lanegauge.sources.paths import exists


@dataclass(frozen=True)
class KeyedTable:
    """A table that keeps only the row with the highest version for each key.

    Upserts are therefore order-independent and idempotent, which makes retries safe.

    Attributes:
        path: The table's directory.
        schema: The table schema, including the partition column.
        keys: The primary key columns.
        version: The columns, compared in order, that determine the latest row for a key.
        partition: A low-cardinality partition column determined by the key, such as a month.
    """

    path: str
    schema: str
    keys: Sequence[str]
    version: Sequence[str]
    partition: str

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the current rows, or an empty DataFrame if the table does not exist yet."""
        return read_if_exists(spark, self.path, self.schema)

    def upsert(self, changes: DataFrame) -> None:
        """Merge rows into the table, rewriting only the affected partitions.

        The merged partitions are written to a journal before they replace the table's. If the
        application crashes while Spark swaps a partition, rerunning the upsert restores it.
        """
        spark = changes.sparkSession
        changes = changes.to(StructType.fromDDL(self.schema))
        if not exists(spark, self.path):
            self._replace(get_latest_records(changes, self.keys, self.version))
            return

        changes = materialize(changes)
        affected_partitions = [
            row[0] for row in changes.select(self.partition).distinct().collect()
        ]
        if not affected_partitions:
            return
        existing_df = self.read(spark).unionByName(self._read_journal(spark))
        candidates_df = existing_df.filter(
            col(self.partition).isin(affected_partitions)
        ).unionByName(changes)
        merged_df = get_latest_records(
            candidates_df, self.keys, self.version
        ).withColumn("merge", lit("last"))
        overwrite_partitions(merged_df, f"{self.path}/_journal", ["merge"])
        self._replace(self._read_journal(spark))

    def _read_journal(self, spark: SparkSession) -> DataFrame:
        return read_if_exists(spark, f"{self.path}/_journal/merge=last", self.schema)

    def _replace(self, df: DataFrame) -> None:
        # Range partitioning produces few, sorted files and splits large partitions. A rebalance
        # would need adaptive query execution, which Spark disables in stateful streams.
        sort_cols = [self.partition, *self.keys]
        sorted_df = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
        overwrite_partitions(sorted_df, self.path, [self.partition])
