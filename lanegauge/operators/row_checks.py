"""Validation and type casting for the raw string cells of landed rows."""

import operator
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    struct,
    transform,
    try_sum,
    when,
    zeroifnull,
)

from lanegauge.functions.cells import is_numeric, is_unsigned_int, to_bigint, to_double
from lanegauge.schema import COMMODITY, FIELDS, MEASURES, MONTH, TRIPS, Field

NOT_NUMERIC = "not_numeric"
NEGATIVE = "negative"
WRONG_MONTH = "wrong_month"

_TYPE_CONVERTERS = {
    "bigint": to_bigint,
    "double": to_double,
    "string": lambda cell: cell,
}


class CellCheck(NamedTuple):
    """A validation check for one error type on one field."""

    problem: str
    field: Field

    @property
    def turn(self) -> int:
        """The index of this check in ``CELL_CHECKS``."""
        return CELL_CHECKS.index(self)

    def failed(self) -> Column:
        """Return whether a row from :func:`with_error_columns` fails this check."""
        return col(_error_column_name(self.field)) == self.turn


# Listed in the order the checks are applied to a file.
CELL_CHECKS = [
    *[
        CellCheck(problem, field)
        for field in MEASURES
        for problem in (NOT_NUMERIC, NEGATIVE)
    ],
    CellCheck(WRONG_MONTH, MONTH),
]


def cast_to_shipment_schema(df: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Cast raw string cells to the 17 shipment columns. Unparseable numbers become null."""
    typed_columns = [
        _TYPE_CONVERTERS[field.type](col(field.cell)).alias(field.name)
        for field in FIELDS
    ]
    return df.select(*passthrough_columns, *typed_columns)


def with_error_columns(df: DataFrame) -> DataFrame:
    """Add an error column per validated field, holding the index of the failed check or null."""

    def validate_measure(field: Field) -> Column:
        cell = col(field.cell)
        return (
            when(is_unsigned_int(cell), None)
            .when(~is_numeric(cell), CellCheck(NOT_NUMERIC, field).turn)
            .when(cell.cast("double") < 0, CellCheck(NEGATIVE, field).turn)
        )

    is_wrong_month = ~col(MONTH.cell).eqNullSafe(col("file_month"))
    error_columns = {
        _error_column_name(field): validate_measure(field) for field in MEASURES
    }
    error_columns[_error_column_name(MONTH)] = when(
        is_wrong_month, CellCheck(WRONG_MONTH, MONTH).turn
    )
    return df.withColumns(error_columns)


def first_failed_check() -> Column:
    """Return the index of a row's first failed check, or null if the row is valid.

    Requires the columns added by :func:`with_error_columns`.
    """
    return coalesce(*_error_column_names())


def filter_valid_rows(df: DataFrame) -> DataFrame:
    """Return the rows that pass every check."""
    return (
        with_error_columns(df).filter(first_failed_check().isNull()).select(df.columns)
    )


def filter_invalid_rows(df: DataFrame) -> DataFrame:
    """Return invalid rows with ``problems``: each invalid cell's header, error type and raw value."""

    def build_error_struct(check_index: Column) -> Column:
        return struct(
            lit([check.field.header for check in CELL_CHECKS])[check_index].alias(
                "column_name"
            ),
            lit([check.problem for check in CELL_CHECKS])[check_index].alias("problem"),
            array(*[check.field.cell for check in CELL_CHECKS])[check_index].alias(
                "cell"
            ),
        )

    problems = transform(
        array_compact(array(*_error_column_names())), build_error_struct
    )
    invalid_df = with_error_columns(df).filter(first_failed_check().isNotNull())
    return invalid_df.select(*df.columns, problems.alias("problems"))


def count_invalid_rows(df: DataFrame) -> DataFrame:
    """Count each file's rows, in total and by error type. Also supports streaming DataFrames.

    ``trips`` is null for a file whose total overflows a 64-bit integer.
    """

    def count_rows_with(problem: str) -> Column:
        failures = [check.failed() for check in CELL_CHECKS if check.problem == problem]
        return count_if(reduce(operator.or_, failures)).alias(f"{problem}_rows")

    month_key = col("file_month").cast("bigint").alias("month_key")
    return (
        with_error_columns(df)
        .groupBy("file_id", month_key)
        .agg(
            count("*").alias("row_count"),
            *map(count_rows_with, (NOT_NUMERIC, NEGATIVE, WRONG_MONTH)),
            count_if(isnull(COMMODITY.cell)).alias("unlabelled_rows"),
            try_sum(zeroifnull(to_bigint(col(TRIPS.cell)))).alias("trips"),
        )
    )


def _error_column_name(field: Field) -> str:
    return f"{field.name}_fault"


def _error_column_names() -> list[str]:
    return [_error_column_name(field) for field in (*MEASURES, MONTH)]
