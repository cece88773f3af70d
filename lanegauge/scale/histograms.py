"""Exact order statistics for groups that are too large for one task, without sorting them.

Each task receives only a group's histogram and evaluates the statistic on it, interpolating values
within each bin. Spark then splits only the bins that the result depended on, and the statistic is
evaluated again. The result is exact once it depends only on bins with a single distinct value.

Each refinement makes bins about a thousand times narrower and costs one scan, which shuffles only
partial counts. A multi-step statistic needs barely more scans than a median, because the
interpolated values already identify the relevant bins for all of its steps.
"""

import math
from bisect import bisect_left
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    isnotnull,
    lit,
    log1p,
    signum,
    when,
    width_bucket,
)

from lanegauge.cluster import get_max_group_rows, materialize, register_pickle_by_value
from lanegauge.scale.skew import join_lookup

register_pickle_by_value(__name__)

_SPLITS_PER_BIN = 1024


class HistogramValues:
    """A group's values in ascending order, estimated from its histogram. Ranks are zero-based."""

    def __init__(self, lows: np.ndarray, highs: np.ndarray, counts: np.ndarray) -> None:
        self._lows = lows
        self._highs = highs
        self._counts = counts
        self._ends = counts.cumsum()
        self._relied_on: list[int] = []

    def __len__(self) -> int:
        return int(self._ends[-1])

    def __getitem__(self, rank: int) -> float:
        bin_index = self._ends.searchsorted(rank, side="right")
        self._relied_on.append(bin_index)
        low = float(self._lows[bin_index])
        high = float(self._highs[bin_index])
        if not low < high:
            return low
        fraction_above = (self._ends[bin_index] - 1 - rank) / (
            self._counts[bin_index] - 1
        )
        return max(low, high - float(fraction_above) * (high - low))

    def first_where(
        self, start: int, stop: int, predicate: Callable[[int], bool]
    ) -> int:
        """Return the first rank in a range where a monotonic predicate is true, else ``stop``."""
        num_accessed = len(self._relied_on)
        first_rank = bisect_left(range(stop), True, start, key=predicate)
        # The result depends only on the ranks at the boundary, so discard the other search probes.
        del self._relied_on[num_accessed:]
        for rank in range(max(first_rank - 1, start), min(first_rank + 1, stop)):
            predicate(rank)
        return first_rank

    def quantile(self, fraction: float) -> float:
        """Return the linearly interpolated quantile at ``fraction``."""
        position = (len(self) - 1) * fraction
        lower = self[math.floor(position)]
        upper = self[math.ceil(position)]
        weight = position % 1
        return lower if lower == upper else (1 - weight) * lower + weight * upper

    def median_and_mad(self, start: int, stop: int) -> tuple[float, float]:
        """Return the median and median absolute deviation (MAD) of a range of ranks."""
        lower = (stop - start - 1) // 2
        upper = (stop - start) // 2
        median = (self[start + lower] + self[start + upper]) / 2

        def get_kth_deviation(k: int) -> float:
            """Return the k-th smallest absolute deviation. The k nearest values are contiguous."""
            first_rank = self.first_where(
                start,
                stop - k,
                lambda rank: median - self[rank] <= self[rank + k] - median,
            )
            return max(median - self[first_rank], self[first_rank + k - 1] - median)

        return median, (get_kth_deviation(lower + 1) + get_kth_deviation(upper + 1)) / 2

    def bins_to_split(self) -> np.ndarray:
        """Flag bins where a value was interpolated, plus their neighbours to allow for error."""
        has_multiple_values = self._lows < self._highs
        split_mask = np.zeros(len(has_multiple_values), dtype=bool)
        if has_multiple_values[self._relied_on].any():
            for bin_index in self._relied_on:
                split_mask[max(bin_index - 1, 0) : bin_index + 2] = True
        return split_mask & has_multiple_values


class InMemoryValues(HistogramValues):
    """The ascending values of a group that fits in one task's memory."""

    def __init__(self, values: list[float]) -> None:
        self._values, self._relied_on = values, []

    def __len__(self) -> int:
        return len(self._values)

    def __getitem__(self, rank: int) -> float:
        return self._values[rank]


def compute_order_statistics(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    statistic: Callable[[HistogramValues], Sequence[float | None]],
    frequency: str | None = None,
) -> DataFrame:
    """Return one row per group, with the exact result of ``statistic`` in the ``figures`` column.

    Args:
        df: The input, with no nulls in the key or value columns. It is scanned several times.
        keys: Grouping columns.
        value_col: Name of a double column.
        statistic: Function that runs on executors. It should access only a few ranks.
        frequency: Column of frequency weights. By default, each row counts once.
    """

    def evaluate_histogram(histogram: pa.Table) -> pa.Table:
        histogram = histogram.sort_by("_low")
        group = HistogramValues(
            *(histogram[name].to_numpy() for name in ("_low", "_high", "_count"))
        )
        padded_results = [list(statistic(group))] + [None] * (histogram.num_rows - 1)
        flagged = histogram.append_column("_split", pa.array(group.bins_to_split()))
        return flagged.append_column(
            "figures", pa.array(padded_results, pa.list_(pa.float64()))
        )

    # The initial bins are log-scaled so that they suit values of any magnitude.
    initial_bin = floor(signum(value_col) * log1p(F.abs(value_col)) * _SPLITS_PER_BIN)
    weight = (col(frequency) if frequency else lit(1)).alias("_times")
    values_df = df.select(
        *keys, initial_bin.alias("_zone"), col(value_col).alias("_value"), weight
    )
    bins_df = values_df.groupBy(*keys, "_zone").agg(*_bin_aggregates())
    schema = f"{bins_df.schema.toDDL()}, _split boolean, figures array<double>"
    while True:
        evaluated_df = materialize(
            bins_df.groupBy(*keys).applyInArrow(evaluate_histogram, schema)
        )
        to_split_df = evaluated_df.filter("_split").select(bins_df.columns)
        if to_split_df.isEmpty():
            return evaluated_df.filter(isnotnull("figures")).select(*keys, "figures")
        unchanged_df = evaluated_df.filter(~col("_split")).select(bins_df.columns)
        bins_df = unchanged_df.unionByName(
            _split_bins(to_split_df, values_df, [*keys, "_zone"])
        )


def _split_bins(
    bins_df: DataFrame, values: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Split each bin into equal-width buckets, or one per distinct value if its count is small."""
    value = col("_value")
    num_buckets = min(_SPLITS_PER_BIN, get_max_group_rows(bins_df.sparkSession))
    equal_width_bucket = width_bucket(value, "_low", "_high", num_buckets)
    bucket = when(col("_count") <= num_buckets, value).otherwise(equal_width_bucket)
    return (
        join_lookup(values, bins_df, join_keys)
        .filter(value.between(col("_low"), col("_high")))
        .groupBy(*join_keys, col("_low").alias("_bin"), bucket)
        .agg(*_bin_aggregates())
        .select(bins_df.columns)
    )


def _bin_aggregates() -> list[Column]:
    low = F.min("_value").alias("_low")
    high = F.max("_value").alias("_high")
    return [low, high, F.sum("_times").alias("_count")]
