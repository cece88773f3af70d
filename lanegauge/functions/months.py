"""Arithmetic on month keys, which are integers in yyyyMM format."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql.functions import (
    array,
    array_except,
    array_max,
    array_min,
    coalesce,
    concat,
    expr,
    floor,
    format_string,
    lit,
    lpad,
    make_date,
    map_from_arrays,
    raise_error,
    sequence,
    substring,
    transform,
    when,
)


def year_of(month_key: Column) -> Column:
    """Extract the calendar year from a month key."""
    return floor(month_key / 100).cast("int")


def is_valid_month_key(month_key: Column) -> Column:
    """Check whether the key has at most six digits and ends in 01 to 12; false for null."""
    is_valid = month_key.between(1, 999912) & (month_key % 100).between(1, 12)
    return coalesce(is_valid, lit(False))


def month_ordinal(month_key: Column) -> Column:
    """Return the months since January of year 0, so that consecutive months differ by one."""
    return floor(month_key / 100) * 12 + month_key % 100 - 1


def month_key_of(number: Column) -> Column:
    """Convert a month ordinal to a month key; the inverse of :func:`month_ordinal`."""
    return floor(number / 12) * 100 + number % 12 + 1


def period_of(month_key: Column) -> Column:
    """Return the first day of the month. An invalid key fails the query."""
    error_message = format_string("Not a yyyyMM month: %s", month_key.cast("string"))
    first_day = make_date(year_of(month_key), (month_key % 100).cast("int"), lit(1))
    return when(is_valid_month_key(month_key), first_day).otherwise(
        raise_error(error_message)
    )


def month_label(month_key: Column) -> Column:
    """Format a month key as yyyy-MM."""
    digits = format_month_key(month_key)
    return concat(substring(digits, 1, 4), lit("-"), substring(digits, 5, 2))


def format_month_key(month_key: Column) -> Column:
    """Format a month key as the zero-padded yyyyMM string used in file names."""
    return lpad(month_key.cast("string"), 6, "0")


def missing_months(month_keys: Column) -> Column:
    """Return the months missing between an array's earliest and latest month, in ascending order."""
    ordinals = sequence(
        month_ordinal(array_min(month_keys)), month_ordinal(array_max(month_keys))
    )
    return coalesce(
        array_except(transform(ordinals, month_key_of), month_keys), array()
    )


def month_array(month_keys: Iterable[int]) -> Column:
    """Build an array literal of month keys."""
    return expr(f"array({', '.join(f'{key:d}' for key in month_keys)})").cast(
        "array<bigint>"
    )


def month_map(values_by_month: Mapping[int, float], value_type: str) -> Column:
    """Build a map literal from month keys to numbers."""
    values = lit(list(values_by_month.values())).cast(f"array<{value_type}>")
    return map_from_arrays(month_array(values_by_month), values)


def month_window(order_by: Column | str = "month_key") -> WindowSpec:
    """Return an unpartitioned window for tables with one row per month.

    The single partition is safe because its size is bounded by the number of months.
    """
    return Window.orderBy(order_by)
