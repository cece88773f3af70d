"""Small hand-computed test cases for queries otherwise validated only against their SQL."""

import json
from datetime import timedelta
from math import exp, log

import numpy as np
import pytest

from lanegauge.operators.scores import backtest_alerts
from lanegauge.plans.catalog import get_all_queries
from lanegauge.schema import REQUIRED_HEADERS
from tests.builders import (
    NOON,
    download_file_name,
    drop,
    make_landing_tables,
    make_lane_series,
    make_shipment,
    make_workbook_rows,
    write_tables,
)
from tests.comparing import assert_same_rows

NEXT_DAY_NOON = NOON + timedelta(days=1)


@pytest.fixture
def expect(spark, tmp_path):
    """Return a helper that runs a query on the given tables and checks all or selected columns."""

    def assert_query_result(
        query_name: str,
        expected: list[tuple],
        columns: str = "",
        where: str = "true",
        **tables,
    ):
        result_df = get_all_queries()[query_name](
            spark, write_tables(tmp_path, **tables)
        ).filter(where)
        result_df = result_df.select(columns.split() or result_df.columns)
        assert_same_rows(
            result_df,
            [dict(zip(result_df.columns, row, strict=True)) for row in expected],
        )

    return assert_query_result


def test_discovery_treats_landing_time_ties_as_on_time_and_month_13_as_unrecognized(
    expect,
):
    files = [
        drop(202111) | {"landed_at": NEXT_DAY_NOON},
        drop(202202),
        drop(202203),
        drop(202113),
    ]
    expected = [
        (
            1,
            3,
            202111,
            202203,
            [202112, 202201],
            [202111],
            [download_file_name(202113)],
        ),
        (2, 0, None, None, [], [], ["x"]),
    ]
    expect(
        "discover_workbooks",
        expected,
        workbooks=make_workbook_rows(files, [drop(202101, name="x")]),
    )


def test_quality_checks_pass_at_boundary_values(expect):
    boundary_file = drop(202101, mercancia=None, galones="-0")
    invalid_file = drop(
        202102, 9, header=REQUIRED_HEADERS[:-1], mercancia=None, mes=None, galones="1d"
    )
    expected = [
        (2, "missing_columns", "KILOGRAMOSREGRESO", 1.0, "fail"),
        (2, "too_few_rows", "*", 9.0, "fail"),
        (2, "not_numeric", "GALONES", 1.0, "fail"),
        (2, "wrong_month", "MES", 1.0, "fail"),
        (2, "null_rate", "MERCANCIA", 1 / 9, "warn"),
    ]
    expect(
        "drop_check_report",
        expected,
        where="outcome != 'pass'",
        **make_landing_tables([boundary_file, invalid_file]),
    )


def test_month_values_are_compared_without_trimming(expect):
    files = [
        drop(202102, 4, mes="202012"),
        drop(202103, 1, mes=" 202103"),
        drop(202104, 1, "x"),
    ]
    expected = [
        (1, "202012", 1, 0.25, "earlier"),
        (1, "202102", 3, 0.75, "same"),
        (2, " 202103", 1, 1.0, "invalid"),
        (3, "202104", 1, 1.0, "unnamed"),
    ]
    expect(
        "drop_month_contents",
        expected,
        **make_landing_tables([*files, drop(202105, 0)]),
    )


def test_row_count_stats_break_ties_by_earliest_month_and_truncate_median(expect):
    files = [
        drop(202104, 5),
        drop(202102, 5),
        drop(202103, 0),
        drop(202101, 2),
        drop(1, 9, "x"),
    ]
    expect(
        "drop_row_count_stats",
        [(4, 0, 202103, 5, 202102, 3)],
        **make_landing_tables(files),
    )


def test_schema_drift_reports_unrecognized_files_but_never_uses_them_as_baseline(
    expect,
):
    files = [
        drop(202101, 1, header=["A", "B"]),
        drop(202102, 2, "Copia.xlsx", header=["B", "C"]),
    ]
    expected = [(1, 202101, 1, 2, [], []), (2, None, 2, 2, ["A"], ["C"])]
    expect("drop_schema_drift", expected, **make_landing_tables(files))


def test_only_months_before_an_invalid_file_are_marked_for_ingestion(expect):
    row_counts = {202101: 1, 202104: 10, 202105: 1, 202106: 10, 202107: 1}
    next_steps = [
        "compare",
        "publish",
        "restore",
        "ingest",
        "download_again",
        "blocked",
    ]
    expect(
        "month_reconciliation",
        list(enumerate([*next_steps, "download_again"], start=202101)),
        "month_key next_step",
        shipments=make_lane_series("A → B", [1, 1]),
        published_months=[
            {"month_key": month_key, "published_at": NOON}
            for month_key in (202101, 202103)
        ],
        **make_landing_tables(
            [
                drop(*file_spec) | {"landed_at": NEXT_DAY_NOON}
                for file_spec in row_counts.items()
            ]
        ),
    )


def test_revision_audit_reports_both_row_versions_and_compares_numbers_by_value(expect):
    files = [
        drop(202101, 2, viajestotales="1.0"),
        drop(202102, 2, mercancia=None),
        drop(202103),
    ]
    expected = [(2, "MAIZ", 2, 1), (2, None, 0, 1)]
    columns = "file_id commodity stored_copies file_copies"
    shipments = make_lane_series("A → B", [100, 100]) * 2
    expect(
        "revision_audit",
        expected,
        columns,
        shipments=shipments,
        **make_landing_tables(files),
    )


def test_column_profile_counts_nulls_zeros_and_case_sensitive_distinct_values(expect):
    shipments = [
        make_shipment(commodity=commodity, return_km=km, gallons=None)
        for commodity, km in [("sal", -2.0), ("SAL", 0.0), (None, 0.0)]
    ]
    expected = [
        (202101, "commodity", 3, 1, 2, None, None, None),
        (202101, "gallons", 3, 3, 0, 0, None, None),
        (202101, "return_km", 3, 0, 2, 2, -2.0, 0.0),
    ]
    predicate = "column_name IN ('commodity', 'gallons', 'return_km')"
    expect("monthly_column_profile", expected, where=predicate, shipments=shipments)


def test_identical_rows_with_nulls_count_as_duplicates(expect):
    shipments = [make_shipment(paid=5.0, trips=2)] * 3 + [
        make_shipment(paid=None, trips=None)
    ] * 2
    expected = [(202101, 5, 2, 2, 3, 4, 10.0), (202102, 1, 1, 0, 1, 0, 0.0)]
    expect(
        "repeated_row_audit", expected, shipments=[*shipments, make_shipment(202102)]
    )


def test_duplicate_rows_bias_the_lane_rate(expect):
    shipments = [make_shipment(rate=100.0)] * 3 + [
        make_shipment(rate=200.0),
        make_shipment(202102),
    ]
    expect(
        "repeat_rate_impact",
        [(202101, "A → B", 4, 2, 125.0, 150.0)],
        shipments=shipments,
    )


def test_eligibility_funnel_classifies_rows_by_first_failed_check(expect):
    invalid_overrides = [{"paid": None, "km": 1.0}, {"km": 199.9}, {"dest_name": None}]
    shipments = [
        make_shipment(**overrides)
        for overrides in [*invalid_overrides, {"km": 200.0, "dest_code": None}]
    ]
    expected = [
        (outcome, 1, 0.25) for outcome in ("unpaid", "short", "no_lane", "eligible")
    ]
    expect(
        "eligibility_funnel",
        expected,
        "outcome row_count row_share",
        shipments=shipments,
    )


def test_town_code_conflicts_when_it_has_multiple_spellings_or_no_lookup_match(expect):
    unmatched_shipment = make_shipment(lane="Z → C", origin_code=None, dest_code=3)
    shipments = [make_shipment(), make_shipment(lane="a → B"), unmatched_shipment]
    towns = [{"town_code": code, "town": "T"} for code in (1, 2)]
    expected = [
        *[(1, name, 1, 2, 1, "A", True) for name in "Aa"],
        (3, "C", 1, 1, 1, "C", False),
    ]
    expect("town_name_conflicts", expected, shipments=shipments, towns=towns)


def test_low_density_lane_reduces_basket_coverage(expect):
    shipments = [
        make_shipment(paid=10.0),
        make_shipment(lane="C → D", trips=3, kg=1000.0, paid=40.0),
    ]
    expect("basket_coverage", [(202101, 2, 1, 0.25, 0.2)], shipments=shipments)


def test_index_history_is_revised_when_a_lane_becomes_volatile(expect):
    shipments = make_lane_series("A → B", [100, 100, 100]) + make_lane_series(
        "C → D", [100, 121, 50]
    )
    expected = [
        (202101, ["A → B", "C → D"], [], None, None),
        (202102, [], [], log(1.1), 0.0),
        (202103, [], ["C → D"], 0.0, 0.0),
    ]
    expect("index_revisions", expected, shipments=shipments)


def test_distance_and_density_thresholds_each_change_the_factor(expect):
    shipments = make_lane_series(
        "A → B", [100, 121], km=600.0, kg=7000.0
    ) + make_lane_series("C → D", [100, 100])
    expected = [(200, 5, 2, log(1.1)), (200, 10, 1, 0.0), (600, 5, 1, log(1.21))]
    columns = "min_km min_density lanes factor"
    predicate = "top_n = 10 AND max_volatility_pct = 10"
    expect("gate_sensitivity", expected, columns, predicate, shipments=shipments)


def test_top_movers_rank_by_rounded_absolute_residual_then_lane_name(expect):
    log_changes = dict(
        zip("ABCDEFG", [-0.1, 0.1004, 0.0, 0.0, 0.0, 0.0, 0.2], strict=True)
    )
    shipments = [
        row
        for town, x in log_changes.items()
        for row in make_lane_series(f"{town} → Z", [1, exp(x)])
    ]
    ranked = [("G", 20.0), ("A", -10.0), ("B", 10.0), ("C", 0.0), ("D", 0.0)]
    expected = [
        (rank, f"{town} → Z", pct) for rank, (town, pct) in enumerate(ranked, start=1)
    ]
    expect(
        "network_top_movers",
        expected,
        "position lane residual_pct",
        shipments=shipments,
    )


def test_alert_thresholds_are_percentiles_of_strictly_earlier_scores(spark):
    rng = np.random.default_rng(3)
    steps = rng.integers(2, 9, 70_000)
    z_scores = rng.standard_t(3, 70_000).round(3)
    rows = [
        (step, step, "lane", 0.0, z)
        for step, z in zip(steps.tolist(), z_scores.tolist())
    ]
    schema = "month_key long, step int, lane string, residual double, z double"
    backtest_df = backtest_alerts(spark.createDataFrame(rows, schema), first_step=2)
    monthly_df = backtest_df.groupBy("month_key", "threshold", "past_scores").agg(
        {"alert": "count_if"}
    )
    for step, threshold, past_count, alert_count in monthly_df.collect():
        past_scores = np.abs(z_scores[steps < step])
        assert past_count == len(past_scores)
        assert threshold == (
            pytest.approx(np.quantile(past_scores, 0.99)) if past_count else None
        )
        assert (
            alert_count
            == (np.abs(z_scores[steps == step]) > (threshold or np.inf)).sum()
        )


def test_formula_underestimates_when_longer_route_has_heavier_load(expect):
    shipments = [make_shipment(km=600.0, kg=3000.0), make_shipment(km=200.0, kg=1000.0)]
    expected = [("A → B", 2, 2, 200.0, 600.0, 200.0, 0.5, 0.8)]
    expect("route_distance_check", expected, shipments=shipments)


def test_density_quartiles_include_duplicate_loads_and_ignore_nulls(expect):
    shipments = [make_shipment(kg=kg) for kg in (4000.0, 4000.0, 4000.0, None)]
    shipments += [
        make_shipment(202102, kg=12_000.0),
        make_shipment(lane="C → D", trips=0),
    ]
    expected = [
        ("A → B", 4.8, 4.0, 4.0, 6.0, 2, 1),
        ("C → D", None, None, None, None, 1, 0),
    ]
    expect("lane_density_profile", expected, shipments=shipments)


def test_month_missing_from_all_lanes_is_not_a_gap(expect):
    shipments = make_lane_series("A → B", [1, None, 1, None, None, 1])
    shipments += make_lane_series("C → D", [None, None, None, 1, 1], kg=0.0)
    expect(
        "lane_history_gaps",
        [("A → B", 202101, 202106, 3, 1, 2, 2)],
        shipments=shipments,
    )


def test_year_over_year_pools_trailing_rows_and_requires_exact_prior_year_month(expect):
    shipments = [
        make_shipment(),
        make_shipment(202201, rate=150.0),
        make_shipment(202202, rate=50.0, trips=3),
    ]
    expected = [
        ("A → B", 202101, 100.0, None, None, 1, 100.0),
        ("A → B", 202201, 150.0, 100.0, 1.5, 1, 150.0),
        ("A → B", 202202, 50.0, None, None, 2, 75.0),
    ]
    expect("lane_year_over_year", expected, shipments=shipments)


def test_shift_to_expensive_commodity_is_attributed_to_mix_not_price(expect):
    expensive_overrides = {"rate": 300.0, "commodity_code": None}
    shipments = [
        *make_lane_series("A → B", [100, 100]),
        make_shipment(**expensive_overrides),
        make_shipment(202102, trips=3, **expensive_overrides),
    ]
    expect(
        "commodity_mix_effect",
        [(202102, "A → B", 1.25, 2, 1.0, 1.25)],
        shipments=shipments,
    )


def test_rows_with_null_commodity_do_not_extend_the_month_axis(expect):
    shipments = make_lane_series("A → B", [100, None, 400, 200]) + make_lane_series(
        "C → D", [100, None, 100], trips=2
    )
    expected = [(10, 202103, 2, 3, log(2), 200.0), (10, 202104, 1, 1, -log(2), 100.0)]
    expect(
        "commodity_factors",
        expected,
        shipments=[*shipments, make_shipment(202102, commodity_code=None)],
    )


def test_chain_index_weights_matched_lanes_by_mean_share(expect):
    shipments = make_lane_series("A → B", [100, 300]) + make_lane_series(
        "C → D", [100, 100]
    )
    shipments += make_lane_series("E → F", [None, 100])
    chain_link = 3 ** ((0.5 + 0.75) / 2)
    expected = [
        (202101, 0, None, 100.0, 0.0),
        (202102, 2, chain_link, 100 * chain_link, 0.8),
    ]
    expect("weighted_chain_index", expected, shipments=shipments)


def test_department_rates_sum_per_row_tonne_km(expect):
    shipments = [
        make_shipment(km=200.0, paid=600.0),
        make_shipment(km=800.0, paid=2400.0, dest_code=None),
    ]
    towns = [
        {"town_code": 1, "town": "A", "department": "SUR"},
        {"town_code": 2, "town": "B"},
    ]
    rollup_keys = ["pair SUR (unknown)", "origin SUR (all)", "nation (all) (all)"]
    expected = [
        (202101, *key.split(), 1, 2, 3000.0, 30_000.0, 0.1) for key in rollup_keys
    ]
    expect(
        "department_rates",
        expected,
        shipments=[*shipments, make_shipment(kg=0.0)],
        towns=towns,
    )


def test_direction_imbalance_requires_both_directions_in_the_same_year(expect):
    shipments = [
        make_shipment(trips=3),
        make_shipment(202112, "B → A", 50.0),
        make_shipment(202201, "B → A"),
    ]
    expected = [(2021, "A", "B", 3, 1, 100.0, 50.0, 0.75, 2.0)]
    expect("direction_imbalance", expected, shipments=shipments)


def test_lane_with_twice_the_market_return_has_beta_of_two(expect):
    def make_lane_with_beta(town: str, beta: float, months: int = 13) -> list[dict]:
        return make_lane_series(
            f"{town} → Z", [exp(beta * 0.1 * (i % 3)) for i in range(months)]
        )

    shipments = (
        make_lane_with_beta("A", 1)
        + make_lane_with_beta("B", 1, months=12)
        + make_lane_with_beta("C", 2)
        + make_lane_with_beta("D", 0)
    )
    expected = [
        (f"{town} → Z", 12, 0.0, beta)
        for town, beta in [("A", 1.0), ("C", 2.0), ("D", 0.0)]
    ]
    expect("market_betas", expected, "lane months alpha beta", shipments=shipments)


def test_lane_trend_accounts_for_gap_length_and_ignores_outliers(expect):
    rates = [100 * exp(0.01 * i) for i in range(15)]
    rates_with_outlier = [*rates[:5], None, None, *rates[7:14], 9000]
    shipments = make_lane_series("A → B", rates_with_outlier) + make_lane_series(
        "C → D", rates[:11]
    )
    expect("lane_trends", [("A → B", 13, exp(0.12), rates[14])], shipments=shipments)


def test_origin_cohesion_is_correlation_with_leave_one_out_mean(expect):
    log_rates = np.random.default_rng(5).normal(size=(5, 14))
    lanes = ["P → A", "P → B", "P → C", "Q → A", "R → A"]
    shipments = [
        row
        for i, lane in enumerate(lanes)
        for row in make_lane_series(lane, np.exp(log_rates[i]))
    ]
    origin_residuals = (np.diff(log_rates) - np.median(np.diff(log_rates), axis=0))[:3]
    expected = [
        (
            "P",
            town,
            13,
            float(
                np.corrcoef(
                    lane_residuals, origin_residuals.sum(axis=0) - lane_residuals
                )[0, 1]
            ),
        )
        for town, lane_residuals in zip("ABC", origin_residuals, strict=True)
    ]
    expect("origin_cohesion", expected, shipments=shipments)
