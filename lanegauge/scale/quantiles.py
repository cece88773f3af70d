"""Exact quantiles for groups of any size.

Spark's ``percentile`` is exact, but it collects every distinct value of a group in one task. It is
used for groups that fit in a task; quantiles of larger groups are computed from histograms.
"""

import math
from collections.abc import Iterable, Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    any_value,
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    percentile,
    shiftright,
    when,
)

from lanegauge.cluster import get_max_group_rows
from lanegauge.scale.histograms import compute_order_statistics
from lanegauge.scale.ranking import with_global_rank
from lanegauge.scale.skew import join_lookup, split_hot_groups

_BIN_BITS = 8


def compute_exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    fractions: Mapping[str, float],
    extra_aggs: Sequence[Column] = (),
    largest_group: int | None = None,
    frequency: str | None = None,
) -> DataFrame:
    """Return one row per group with its linearly interpolated quantiles, ignoring null values.

    Args:
        df: The input. It is scanned more than once, so materialize it if it is costly to compute.
        keys: Non-null grouping columns.
        value_col: Name of a double column.
        fractions: Mapping from output column name to quantile fraction, between 0 and 1.
        extra_aggs: Additional aggregates to compute in the same pass.
        largest_group: Known upper bound on group size, which can avoid counting rows per group.
        frequency: Column of frequency weights. By default, each row counts once.
    """
    probabilities = list(fractions.values())
    weight = col(frequency) if frequency else lit(1)
    quantiles, hot_df = percentile(value_col, probabilities, weight), None
    if largest_group is None or largest_group > get_max_group_rows(df.sparkSession):
        weighted_df = df.select(
            *keys, col(value_col).cast("double"), weight.alias("_frequency")
        )
        _, hot_df = split_hot_groups(weighted_df.filter(isnotnull(value_col)), keys)
    if hot_df is not None:
        hot_quantiles_df = compute_order_statistics(
            hot_df,
            keys,
            value_col,
            lambda group: [*map(group.quantile, probabilities)],
            "_frequency",
        )
        df = join_lookup(df, hot_quantiles_df, keys, "left")
        non_hot_value = when(isnull("figures"), col(value_col))
        quantiles = coalesce(
            any_value("figures"), percentile(non_hot_value, probabilities, weight)
        )
    quantile_cols = [
        quantiles[index].alias(name) for index, name in enumerate(fractions)
    ]
    return df.groupBy(*keys).agg(*quantile_cols, *extra_aggs)


def compute_expanding_quantile(
    df: DataFrame, step_col: str, value_col: str, fraction: float, bounds: Iterable[int]
) -> dict[int, tuple[float, int]]:
    """Map each bound to the exact quantile and count of the values with ``step_col`` below it.

    Rows are not replicated per bound. All values are ranked once and counted by step and rank bin,
    and only bins that contain a target rank are refined. The counts are collected to the driver, so
    ``step_col`` must have low cardinality (e.g. months). Bounds with no values below are omitted.
    """
    ranked_df = with_global_rank(df.select(step_col, value_col), [value_col], "_rank")
    step_sizes = dict(ranked_df.groupBy(step_col).count().collect())
    counts = {
        bound: sum(size for step, size in step_sizes.items() if step < bound)
        for bound in bounds
    }
    positions = {
        bound: (count - 1) * fraction for bound, count in counts.items() if count
    }
    # Each search tracks the bin containing its target value and the target's offset in that bin.
    searches = {
        (bound, round_fn): (0, round_fn(position))
        for bound, position in positions.items()
        for round_fn in (math.floor, math.ceil)
    }
    for shift in reversed(range(0, sum(step_sizes.values()).bit_length(), _BIN_BITS)):
        bin_id = shiftright("_rank", shift)
        parent_bins = {parent_bin for parent_bin, _ in searches.values()}
        candidates_df = ranked_df.filter(
            shiftright(bin_id, _BIN_BITS).isin(parent_bins)
        )
        bin_ids, steps, bin_counts = map(
            np.asarray, candidates_df.groupBy(bin_id, step_col).count().toArrow()
        )
        for (bound, round_fn), (parent_bin, offset) in searches.items():
            indices = np.flatnonzero(
                (bin_ids >> _BIN_BITS == parent_bin) & (steps < bound)
            )
            indices = indices[np.argsort(bin_ids[indices])]
            target_bin = bin_ids[
                indices[bin_counts[indices].cumsum().searchsorted(offset, "right")]
            ]
            num_skipped = bin_counts[indices][bin_ids[indices] < target_bin].sum()
            searches[bound, round_fn] = int(target_bin), int(offset - num_skipped)

    targets_df = ranked_df.filter(
        col("_rank").isin({rank for rank, _ in searches.values()})
    )
    value_by_rank = dict(targets_df.select("_rank", value_col).collect())

    def interpolate(bound: int) -> float:
        lower, upper = (
            value_by_rank[searches[bound, round_fn][0]]
            for round_fn in (math.floor, math.ceil)
        )
        weight = positions[bound] % 1
        return lower if lower == upper else (1 - weight) * lower + weight * upper

    return {bound: (interpolate(bound), counts[bound]) for bound in positions}
