"""Helpers for reading partitioned tables and overwriting individual partitions."""

from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    count,
    format_string,
    lit,
    spark_partition_id,
    split,
    transform,
    when,
)
from pyspark.sql.types import StructType

from lanegauge.cluster import changed_setting
from lanegauge.sources.paths import escape_glob, exists, list_names

# Characters that Spark escapes as %XX in partition directory names.
_ESCAPED_CHARS_PATTERN = r"""[\x01-\x1F\x7F"#%'*/:=?\\{\[\]^]"""
# Each open file buffers a row group. Together they use less than one default 128 MB row group.
_MAX_OPEN_FILES, _ROW_GROUP_BYTES = 24, 4 << 20
# Below this average row count per file, compacting the output is worth a shuffle.
_MIN_ROWS_PER_FILE = 25_000


def read_if_exists(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame if it does not exist yet."""
    if exists(spark, path):
        return spark.read.schema(schema).parquet(escape_glob(path))
    return spark.createDataFrame([], schema).limit(0)


def overwrite_partitions(
    rows: DataFrame,
    path: str,
    by: Sequence[str],
    file_format: str = "parquet",
    **options: object,
) -> None:
    """Overwrite the partitions present in ``rows``, leaving all others unchanged.

    Spark writes to a hidden staging directory and commits each partition only after every task
    has succeeded. A lost executor or a failed job leaves no partial partition.
    """
    writer = rows.write.mode("overwrite").options(
        partitionOverwriteMode="dynamic", **options
    )
    writer.partitionBy(*by).format(file_format).save(path)


def restate_partitions(
    rows: DataFrame, path: str, by: str, values: Collection[object] | None = None
) -> None:
    """Replace the whole table, or the partitions for the given ``values``, with ``rows``.

    An existing partition that no longer has rows is overwritten with an empty one. ``rows`` is
    evaluated twice only when such a stale partition could exist.
    """
    stale_values = set(list_partition_values(rows.sparkSession, path, by))
    if values is not None:
        stale_values &= set(map(str, values))
    if stale_values:
        stale_values -= {
            row[0] for row in rows.select(col(by).cast("string")).distinct().collect()
        }
    overwrite_partitions(rows, path, [by])
    for value in sorted(stale_values):
        rows.drop(by).limit(0).write.mode("overwrite").parquet(f"{path}/{by}={value}")


def list_partition_values(spark: SparkSession, path: str, by: str) -> list[str]:
    """List the values of a table's first partition column, parsed from its directory names."""
    return [name.removeprefix(f"{by}=") for name in list_names(spark, path, f"{by}=*")]


def partition_folder(by: str, value: Column) -> Column:
    """Return the escaped directory name that Spark uses for a partition value."""

    def escape_char(character: Column) -> Column:
        escaped = format_string("%%%02X", F.ascii(character))
        return when(character.rlike(_ESCAPED_CHARS_PATTERN), escaped).otherwise(
            character
        )

    text = value.cast("string")
    escaped_text = array_join(transform(split(text, ""), escape_char), "")
    return concat(
        lit(f"{by}="),
        when(text.rlike(_ESCAPED_CHARS_PATTERN), escaped_text).otherwise(text),
    )


def repartition_for_write(
    rows: DataFrame, *by: str, laid_out_like: DataFrame | None = None
) -> DataFrame:
    """Rebalance rows by the partition columns before a write, splitting skewed partitions.

    ``laid_out_like`` is an optional scan with the same physical partitioning as ``rows``. If a pass
    over its ``by`` columns shows that it is already clustered, the shuffle is skipped and ``rows``
    is returned unchanged, to be written within :func:`unsorted_writes`.
    """
    if laid_out_like is not None and _is_clustered_by(laid_out_like, by):
        return rows
    return rows.hint("rebalance", *by)


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Enable concurrent writers, so tasks keep one file open per partition instead of sorting."""
    with (
        changed_setting(
            spark, "spark.sql.maxConcurrentOutputFileWriters", str(_MAX_OPEN_FILES)
        ),
        changed_setting(spark, "parquet.block.size", str(_ROW_GROUP_BYTES)),
    ):
        yield


def _is_clustered_by(rows: DataFrame, by: Sequence[str]) -> bool:
    """Return whether writing without a shuffle would avoid too many open files and small files."""
    file_stats_df = rows.groupBy(spark_partition_id().alias("_task"), *by).count()
    task_stats_df = file_stats_df.groupBy("_task").agg(
        count("*").alias("files"), F.sum("count").alias("rows")
    )
    within_open_file_limit = F.max("files") < _MAX_OPEN_FILES
    meets_min_rows = F.sum("rows") >= F.sum("files") * _MIN_ROWS_PER_FILE
    return bool(task_stats_df.agg(within_open_file_limit & meets_min_rows).first()[0])
