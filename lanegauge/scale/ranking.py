"""Ranking, top-k and deduplication that avoid sorting a whole table or group in one task."""

from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from lanegauge.cluster import materialize


def with_global_rank(
    df: DataFrame, order_by: Sequence[Column | str], rank_col: str
) -> DataFrame:
    """Add a global row number, starting at 1, in the given order.

    The input is range-partitioned and sorted. Rows are numbered within each partition and offset by
    the sizes of the preceding partitions; only one count per partition is collected and broadcast.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed_df = materialize(
        sorted_df.withColumns(
            {"_slice": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    stats_df = indexed_df.groupBy("_slice").agg(
        count("*").alias("size"), F.min("_serial")
    )
    partitions = sorted(stats_df.collect())
    first_ranks = accumulate((size for _, size, _ in partitions), initial=1)
    offsets = pa.table(
        {
            "_slice": pa.array(
                [partition_id for partition_id, _, _ in partitions], pa.int32()
            ),
            "_shift": pa.array(
                [
                    rank - min_id
                    for (_, _, min_id), rank in zip(partitions, first_ranks)
                ],
                pa.int64(),
            ),
        }
    )
    joined_df = indexed_df.join(
        broadcast(df.sparkSession.createDataFrame(offsets)), "_slice"
    )
    return joined_df.select(
        *df.columns, (col("_serial") + col("_shift")).alias(rank_col)
    )


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``k`` rows per group, numbered from 1. Spark prunes before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= k)


def get_latest_records(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``version_cols``, compared in order."""
    non_key_cols = [name for name in df.columns if name not in keys]
    latest_record = max_by(struct(*non_key_cols), struct(*version_cols))
    return (
        df.groupBy(*keys).agg(latest_record.alias("_winner")).select(*keys, "_winner.*")
    )


def most_frequent(value_col: str, count_col: str) -> Column:
    """Return an aggregate for the non-null mode of pre-counted values, the smallest on a tie."""
    candidate = struct((-col(count_col)).alias("rarity"), col(value_col).alias("value"))
    return F.min(when(col(value_col).isNotNull(), candidate))["value"]
