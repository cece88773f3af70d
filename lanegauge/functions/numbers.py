"""Freight metrics and the rounding applied to published figures."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, format_number, lit, replace, try_divide

KG_PER_TONNE = 1000


def total(column: Column | str) -> Column:
    """Sum a column, treating nulls as 0 so that the result is never null."""
    return coalesce(F.sum(column), lit(0))


def sum_columns(*names: str) -> list[Column]:
    """Return the :func:`total` of each column, aliased to its original name."""
    return [total(name).alias(name) for name in names]


def tonne_km(kg: Column, km: Column) -> Column:
    """Compute the tonne-kilometres for carrying ``kg`` over ``km``."""
    return kg / KG_PER_TONNE * km


def unit_rate(paid: Column, kg: Column, km: Column) -> Column:
    """Compute pesos per tonne-kilometre; null if tonne-kilometres are zero."""
    return try_divide(paid, tonne_km(kg, km))


def row_rate() -> Column:
    """Compute the :func:`unit_rate` of a single shipment row."""
    return unit_rate(col("paid"), col("kg"), col("km"))


def density(kg: Column, trips: Column) -> Column:
    """Compute tonnes per trip; null if there are no trips."""
    return try_divide(kg / KG_PER_TONNE, trips)


def format_decimal(value: Column, decimals: int = 0) -> Column:
    """Format a number without thousands separators, rounded as in :func:`round_half_even`."""
    return replace(format_number(value, decimals), lit(","))


def round_half_even(value: Column, decimals: int) -> Column:
    """Round the exact binary value, with ties to even, and never return negative zero.

    ``bround`` rounds the shortest decimal representation instead: it turns 11.95, which is stored
    as 11.9499..., into 12.0. The difference matters because bulletin thresholds are applied to the
    rounded values.
    """
    return format_decimal(value, decimals).try_cast("double") + 0.0
