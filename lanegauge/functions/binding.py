"""Helpers that stop Spark from re-evaluating an expensive expression at every reference."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, inline_outer, transform


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``.

    Spark does not eliminate common subexpressions inside array functions or conditional branches.
    """
    return transform(array(value), body)[0]


def expand_struct(struct: Column) -> Column:
    """Expand a struct's fields into columns, all null for a null struct.

    Unlike ``struct.*``, this is a generator, which the optimizer never inlines downstream.
    """
    return inline_outer(array(struct))
