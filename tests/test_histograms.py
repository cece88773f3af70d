"""Test that histogram statistics are exact once no bin needs further splitting."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lanegauge.scale.histograms import HistogramValues

VALUES_STRATEGY = st.lists(
    st.integers(-3, 3).map(float) | st.floats(-1e6, 1e6), min_size=1, max_size=80
)
HYPOTHESIS_SETTINGS = settings(
    max_examples=300, deadline=None, database=None, derandomize=True
)


def refine_until_converged(values: list[float], statistic):
    """Start from one bin, split flagged bins until none remain, and return the statistic."""
    bins = [np.sort(values)]
    while True:
        bin_stats = [
            (bin_values[0], bin_values[-1], len(bin_values)) for bin_values in bins
        ]
        histogram = HistogramValues(*map(np.array, zip(*bin_stats, strict=True)))
        result = statistic(histogram)
        split_mask = histogram.bins_to_split()
        if not split_mask.any():
            return result
        for index in np.flatnonzero(split_mask)[::-1]:
            distinct = np.unique(bins[index])
            split_index = bins[index].searchsorted(distinct[len(distinct) // 2])
            bins[index : index + 1] = np.split(bins[index], [split_index])


@HYPOTHESIS_SETTINGS
@given(VALUES_STRATEGY, st.floats(0, 1))
def test_quantile_matches_numpy(values, fraction):
    actual = refine_until_converged(
        values, lambda histogram: histogram.quantile(fraction)
    )
    assert actual == pytest.approx(np.quantile(values, fraction), abs=1e-8)


@HYPOTHESIS_SETTINGS
@given(VALUES_STRATEGY, st.data())
def test_median_and_mad_match_numpy_for_any_slice(values, data):
    start = data.draw(st.integers(0, len(values) - 1))
    stop = data.draw(st.integers(start + 1, len(values)))
    sorted_slice = np.sort(values)[start:stop]
    expected = np.median(sorted_slice), np.median(
        np.abs(sorted_slice - np.median(sorted_slice))
    )
    assert (
        refine_until_converged(
            values, lambda histogram: histogram.median_and_mad(start, stop)
        )
        == expected
    )
