"""Tests for column expressions against expected values computed by hand or in pure Python."""

from datetime import date

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import array, col, lit

from lanegauge.functions import cells, months, numbers, robust, text
from tests.builders import make_single_column_df


def assert_maps(spark, column_fn, value_type: str, cases: dict) -> None:
    results = (
        make_single_column_df(spark, list(cases), value_type)
        .select(column_fn(col("value")))
        .collect()
    )
    assert dict(zip(cases, (row[0] for row in results), strict=True)) == cases


def test_only_finite_decimal_numbers_are_numeric(spark):
    numeric = {
        "0": 0.0,
        "007": 7.0,
        " 2.5 ": 2.5,
        "+.5": 0.5,
        "5.": 5.0,
        "-1E2": -100.0,
    }
    non_numeric = [
        "1d",
        "1.234,5",
        "NaN",
        "Infinity",
        "1e999",
        "9" * 400,
        "7\n",
        "\t7",
        "",
        ".",
        "٣",
    ]
    assert_maps(
        spark,
        cells.to_double,
        "string",
        {**numeric, **dict.fromkeys([*non_numeric, None])},
    )
    is_numeric_cases = {
        **dict.fromkeys(numeric, True),
        **dict.fromkeys(non_numeric, False),
        None: None,
    }
    assert_maps(spark, cells.is_numeric, "string", is_numeric_cases)


def test_to_bigint_truncates_toward_zero_and_preserves_precision(spark):
    cases = {
        "2.0": 2,
        "-2.9": -2,
        "1e3": 1000,
        "1e-999": 0,
        "9007199254740993": 2**53 + 1,
        "9223372036854775807": 2**63 - 1,
        "9223372036854775808": None,
        "1e30": None,
        "x": None,
    }
    assert_maps(spark, cells.to_bigint, "string", cases)


def test_month_is_parsed_only_from_exact_file_name_pattern(spark):
    invalid_names = [
        "EstadisticasRNDC_202607 (1).xlsx",
        "~$EstadisticasRNDC_202607.xlsx",
        "estadisticasrndc_202607.xlsx",
        "EstadisticasRNDC_202607.xlsx\n",
        "EstadisticasRNDC_2026071.xlsx",
        "EstadisticasRNDC_202607_xlsx",
    ]
    cases = {"EstadisticasRNDC_202607.xlsx": "202607", **dict.fromkeys(invalid_names)}
    assert_maps(spark, cells.named_month, "string", cases)


@pytest.mark.parametrize("decimals", [0, 1, 2])
def test_round_half_even_matches_python_round(spark, decimals):
    values = [step / 200 for step in range(-3000, 3001)] + [1234567.25, 1e15]
    cases = {value: round(value, decimals) for value in values}
    assert_maps(
        spark,
        lambda x: numbers.round_half_even(x, decimals),
        "double",
        cases | {None: None},
    )


def test_round_half_even_normalizes_negative_zero(spark):
    def round_to_string(value):
        return numbers.round_half_even(value, 1).cast("string")

    assert_maps(spark, round_to_string, "double", {-0.04: "0.0"})


def test_period_of_returns_month_start_and_rejects_invalid_month(spark):
    assert_maps(spark, months.period_of, "bigint", {202412: date(2024, 12, 1)})
    with pytest.raises(SparkRuntimeException, match="202413"):
        assert_maps(spark, months.period_of, "bigint", {202413: None})


def test_missing_months_handles_year_boundary(spark):
    missing_months = months.missing_months(months.month_array([202302, 202211]))
    assert spark.range(1).select(missing_months).first()[0] == [202212, 202301]


def test_array_median_averages_two_middle_values(spark):
    median_and_mad = robust.array_median_and_mad(lit([0.5, 8.0, 1.0, 2.0]))
    empty_median = robust.array_median(array().cast("array<double>"))
    assert tuple(spark.range(1).select(median_and_mad, empty_median).first()) == (
        (1.5, 0.75),
        None,
    )


def test_matching_ignores_case_but_not_accents(spark):
    cases = {
        "BAHÍA SUR → ALTO": True,
        "BAHIA SUR → ALTO": False,
        "ALTO → BAHÍA": False,
        None: None,
    }
    assert_maps(
        spark, lambda lane: text.contains_match(lane, "bahía.*alto"), "string", cases
    )
