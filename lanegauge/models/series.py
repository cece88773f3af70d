"""Helpers that convert lanes to the monthly time series and matrices used as model input."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, isnotnull, size, sort_array, struct

from lanegauge.cluster import register_pickle_by_value

register_pickle_by_value(__name__)


def build_lane_rate_series(lane_months: DataFrame, min_months: int) -> DataFrame:
    """Collect ``rates`` in month order for each lane with at least ``min_months`` priced months."""
    rates = sort_array(collect_list(struct("month_key", "rate"))).alias("rates")
    priced_df = lane_months.filter(isnotnull("rate"))
    return priced_df.groupBy("lane").agg(rates).filter(size("rates") >= min_months)


def to_dense_matrix(
    series: pa.ListArray, months: Sequence[int], fill_value: float
) -> np.ndarray:
    """Pivot lists of (``month_key``, ``value``) into a dense matrix with one column per month."""
    entries = series.flatten()
    row_idx = np.repeat(np.arange(len(series)), series.value_lengths().to_numpy())
    col_idx = np.searchsorted(months, entries.field("month_key").to_numpy())
    matrix = np.full((len(series), len(months)), fill_value)
    matrix[row_idx, col_idx] = entries.field("value").to_numpy()
    return matrix


def compute_gram_matrix(panel: DataFrame, months: Sequence[int]) -> np.ndarray:
    """Compute the Gram matrix X^T X, where X is the zero-filled lane-by-month matrix of ``value``.

    Each task computes a partial product for its partition and Spark sums them. The size of the
    result depends only on the number of months, not the number of lanes.
    """
    num_months = len(months)

    def compute_partial_gram(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_gram = np.zeros((num_months, num_months))
        for batch in batches:
            block = to_dense_matrix(batch["series"], months, 0.0)
            partial_gram += block.T @ block
        nonzero_idx = np.flatnonzero(partial_gram)
        yield pa.record_batch(
            {"position": nonzero_idx, "value": partial_gram.flat[nonzero_idx]}
        )

    series = collect_list(struct("month_key", "value")).alias("series")
    lane_series = panel.groupBy("lane").agg(series)
    partials = lane_series.select("series").mapInArrow(
        compute_partial_gram, "position bigint, value double"
    )
    gram = np.zeros((num_months, num_months))
    for position, value in partials.groupBy("position").sum("value").collect():
        gram.flat[position] = value
    return gram
