"""Skew-tolerant joins, aggregations and splits for data with hot keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    isnotnull,
    isnull,
    least,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

from lanegauge.cluster import (
    get_broadcast_threshold,
    get_max_group_rows,
    materialize,
    materialize_table,
)
from lanegauge.scale.ranking import most_frequent

# Any key outside the top 10,000 by frequency accounts for less than 0.01% of the rows.
_MAX_SALTED_KEYS = 10_000
_FIELD_OVERHEAD_BYTES = 8
# Rows sampled per task's worth of input, and the occurrences at that rate that mark a row as hot.
_DRAWS_PER_TASK, _HOT_DRAWS = 100, 10
# Entry count and length limits that cap the common-text lookup at 10 MB for any input size.
_MAX_USUAL_TEXTS, _MAX_TEXT_BYTES = 5_000, 2_000
# Sample enough rows to fill that lookup even when the input spans only a few tasks.
_MIN_SAMPLE_SIZE = 4 * _MAX_USUAL_TEXTS


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    needed: Column | None = None,
    regroup_by: str | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup table with few rows per key, without sending a hot key to one task.

    The lookup is materialized once and its size estimated. It is broadcast if it fits the session's
    broadcast threshold; otherwise both sides are shuffled, with hot keys salted. In a left join,
    rows that do not satisfy ``needed`` may bypass that shuffle and get nulls. The remaining rows,
    which the shuffle redistributes, are rebalanced by ``regroup_by`` if it is given.
    """
    keys = list(keys)
    lookup_df = materialize(lookup_df)
    if _estimate_size_in_bytes(lookup_df) <= get_broadcast_threshold(df.sparkSession):
        return df.join(broadcast(lookup_df), keys, how)
    if needed is None:
        return _salted_join(df, lookup_df, keys, how)
    joined_df = _salted_join(df.filter(needed), lookup_df, keys, how)
    if regroup_by is not None:
        joined_df = joined_df.hint("rebalance", regroup_by)
    return joined_df.unionByName(
        df.filter(~needed.eqNullSafe(True)), allowMissingColumns=True
    )


def aggregate_for_skew_join(df: DataFrame, key: str, *aggs: Column) -> DataFrame:
    """Aggregate by a potentially skewed key so that the result can be joined back to ``df``.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle.
    Wrapping the key in a no-op function hides the result's partitioning, which forces that shuffle.
    """
    return df.groupBy(key).agg(*aggs).withColumn(key, least(key, key))


def split_hot_groups(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Return the rows of groups that fit in one task, and the materialized hot groups, if any."""
    hot_keys_df = materialize(_find_hot_keys(df, keys).select(*keys))
    if hot_keys_df.isEmpty():
        return df, None
    hot_df = materialize_table(join_lookup(df, hot_keys_df, keys, "left_semi"))
    return join_lookup(df, hot_keys_df, keys, "left_anti"), hot_df


def count_duplicates(
    df: DataFrame, rows_per_task: int = 250_000, coded: Sequence[tuple[str, str]] = ()
) -> DataFrame:
    """Return each distinct row with its exact count in ``copies``, optimized for mostly unique rows.

    A plain ``groupBy`` would hold every row of an input split in a hash table while barely reducing
    the data. Instead, rows are hash-partitioned first, with the partition count scaled to the row
    count. Only rows that sampling identifies as hot are pre-aggregated. Both paths count exactly.

    ``coded`` lists (code column, text label column) pairs. The text columns are compared exactly
    but not returned, so each code's most common text can be left out of the shuffle.
    """

    def count_copies(subset_df: DataFrame) -> DataFrame:
        counts_df = subset_df.groupBy(*subset_df.columns).agg(
            count("*").alias("copies")
        )
        return counts_df.drop("_hash", *[text_col for _, text_col in coded])

    row_count = df.count()
    num_partitions = row_count // rows_per_task + 1
    if num_partitions == 1:
        return count_copies(df)
    num_partitions = max(
        num_partitions, df.sparkSession.sparkContext.defaultParallelism
    )
    row_hash = xxhash64(*df.columns)
    sample_fraction = min(
        1.0, max(_DRAWS_PER_TASK / rows_per_task, _MIN_SAMPLE_SIZE / row_count)
    )
    sample_df = materialize(df.sample(sample_fraction, seed=0))
    hot_threshold = sample_fraction * rows_per_task * _HOT_DRAWS / _DRAWS_PER_TASK
    frequent_df = (
        sample_df.groupBy(row_hash).count().filter(col("count") >= hot_threshold)
    )
    hot_hashes = [
        row[0] for row in frequent_df.orderBy(desc("count")).take(_MAX_SALTED_KEYS)
    ]

    is_hot = row_hash.isin(hot_hashes)
    non_hot_df = df.filter(~is_hot)
    for code_col, text_col in coded:
        non_hot_df = _encode_common_text(non_hot_df, sample_df, code_col, text_col)
    # Including the hash in the grouping key tells Spark that duplicates are already co-located.
    non_hot_counts_df = count_copies(
        non_hot_df.repartition(num_partitions, row_hash).withColumn("_hash", row_hash)
    )
    return (
        non_hot_counts_df.union(count_copies(df.filter(is_hot)))
        if hot_hashes
        else non_hot_counts_df
    )


def _encode_common_text(
    df: DataFrame, sample_df: DataFrame, code_col: str, text_col: str
) -> DataFrame:
    """Swap each frequent code's most common text in ``sample_df`` with the empty string.

    The swap is one-to-one, so rows are equal after encoding if and only if they were equal before.
    """
    eligible_df = sample_df.filter(
        isnotnull(code_col) & (octet_length(text_col) <= _MAX_TEXT_BYTES)
    )
    by_code = eligible_df.groupBy(code_col, text_col).count().groupBy(code_col)
    modes_df = by_code.agg(
        most_frequent(text_col, "count").alias("_usual"), F.max("count").alias("count")
    )
    lookup_df = materialize(
        modes_df.orderBy(desc("count")).limit(_MAX_USUAL_TEXTS).drop("count")
    )
    encoded_text = (
        when(col(text_col) == col("_usual"), "")
        .when(col(text_col) == "", coalesce("_usual", text_col))
        .otherwise(col(text_col))
    )
    joined_df = df.join(broadcast(lookup_df), code_col, "left")
    # Empty strings compress best when placed before the variable-length columns.
    return joined_df.select(encoded_text.alias(text_col), *df.drop(text_col).columns)


def _find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys with too many rows for one task, and the number of salts each needs."""
    num_salts = ceil(count("*") / get_max_group_rows(df.sparkSession)).cast("int")
    return df.groupBy(*keys).agg(num_salts.alias("_ways")).filter(col("_ways") > 1)


def _salted_join(
    df: DataFrame, lookup_df: DataFrame, keys: list[str], how: str
) -> DataFrame:
    hot_keys_df = (
        _find_hot_keys(df, keys).orderBy(desc("_ways")).limit(_MAX_SALTED_KEYS)
    )
    hot_keys_df = broadcast(materialize(hot_keys_df))
    num_salts = coalesce("_ways", lit(1))
    # Salting by input partition ID spreads identical rows too and is deterministic on task retry.
    # Rows with a null join key never match, so they can go to any partition.
    has_null_key = array_contains(array(*[isnull(key) for key in keys]), True)
    salt = when(has_null_key, spark_partition_id()).otherwise(
        spark_partition_id() % num_salts
    )
    all_salts = explode(sequence(lit(0), num_salts - 1))
    salted_df = (
        df.join(hot_keys_df, keys, "left").withColumn("_salt", salt).drop("_ways")
    )
    replicated_df = (
        lookup_df.join(hot_keys_df, keys, "left")
        .withColumn("_salt", all_salts)
        .drop("_ways")
    )
    return salted_df.join(replicated_df.hint("merge"), [*keys, "_salt"], how).drop(
        "_salt"
    )


def _estimate_size_in_bytes(df: DataFrame) -> int:
    row_bytes = sum(
        map(_estimate_field_bytes, df.schema.fields), lit(_FIELD_OVERHEAD_BYTES)
    )
    return df.agg(F.sum(row_bytes)).collect()[0][0] or 0


def _estimate_field_bytes(field: StructField) -> Column:
    if isinstance(field.dataType, (StringType, BinaryType)):
        content = col(field.name)
    elif isinstance(field.dataType, AtomicType):
        return lit(_FIELD_OVERHEAD_BYTES)
    else:
        content = to_json(field.name)
    return coalesce(octet_length(content), lit(0)) + _FIELD_OVERHEAD_BYTES
