"""Medians and robust z-scores over arrays, for groups known to fit in a single row."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import get, shiftright, sort_array, struct, transform, when

from lanegauge.functions.binding import let

# The median absolute deviation (MAD) of a standard normal distribution.
MAD_SCALE_FACTOR = 0.6745


def array_median(values: Column) -> Column:
    """Compute the exact median of a null-free array, averaging the middle two; null if empty."""

    def compute_median(sorted_values: Column) -> Column:
        size = F.size(sorted_values)
        lower_idx = shiftright(size - 1, 1)
        upper_idx = shiftright(size, 1)
        return (get(sorted_values, lower_idx) + get(sorted_values, upper_idx)) / 2

    return let(sort_array(values), compute_median)


def array_median_and_mad(values: Column) -> Column:
    """Return a struct with an array's ``median`` and ``mad`` (median absolute deviation)."""

    def build_stats(median: Column) -> Column:
        mad = array_median(transform(values, lambda value: F.abs(value - median)))
        return struct(median.alias("median"), mad.alias("mad"))

    return let(array_median(values), build_stats)


def robust_z_score(
    value: Column, median: Column, mad: Column, mad_floor: float
) -> Column:
    """Compute the deviation from the median, in standard deviations estimated from the MAD."""
    # Avoid greatest(), which would replace a null MAD with the floor.
    scale = when(mad < mad_floor, mad_floor).otherwise(mad)
    return MAD_SCALE_FACTOR * (value - median) / scale
