"""Test the index rules on cases small enough to verify by hand."""

import math
from itertools import accumulate

import pytest
from pyspark.sql.functions import isnull

from lanegauge import IndexRules
from lanegauge.operators import basket, lanes, moves, routes, scenarios, scores
from tests.builders import make_df, month, make_lane_series, make_shipment
from tests.comparing import to_sorted_records


def make_lane_months(spark, rows):
    return lanes.aggregate_lane_months(make_df(spark, "shipments", rows))


def collect_panel(spark, rows, **rules) -> dict[tuple[str, int], dict]:
    panel_df = basket.build_basket_panel(
        make_lane_months(spark, rows), IndexRules(**rules)
    )
    return {(row["lane"], row["month_key"]): row for row in to_sorted_records(panel_df)}


def get_status_by_lane(panel: dict) -> dict[str, str]:
    return {row["lane"]: row["status"] for row in panel.values()}


def prices_from_log_changes(changes: list[float]) -> list[float]:
    return [100 * math.exp(level) for level in accumulate(changes, initial=0)]


def test_rate_uses_unweighted_mean_distance(spark):
    rows = [
        make_shipment(paid=3e6, kg=30_000.0, km=200.0),
        make_shipment(paid=3e6, kg=10_000.0, km=400.0),
    ]
    assert make_lane_months(spark, rows).first().rate == 500


def test_rate_and_density_are_null_without_weight_or_trips(spark):
    lane_month = make_lane_months(spark, [make_shipment(kg=None, trips=None)]).first()
    assert (lane_month.kg, lane_month.trips, lane_month.rate, lane_month.density) == (
        0,
        0,
        None,
        None,
    )


def test_eligibility_edge_cases(spark):
    eligible_cases = [
        {"origin_code": None},
        {"origin_code": None, "dest_code": None},
        {"km": 200.0},
    ]
    ineligible_cases = [
        {"km": 199.9},
        {"vehicle_config": None},
        {"vehicle_config": "Tracto camión"},
        {"paid": 0.0},
        {"zero_value_trips": 1},
        {"liquid_trips": None},
        {"dest_code": 1},
        {"origin_name": None},
    ]
    rows = [
        make_shipment(commodity_code=i, **case)
        for i, case in enumerate(eligible_cases + ineligible_cases)
    ]
    eligible_rows = lanes.lane_rows(make_df(spark, "shipments", rows)).collect()
    assert sorted(row.commodity_code for row in eligible_rows) == [0, 1, 2]


def test_light_lane_counts_toward_top_n_but_is_excluded_from_basket(spark):
    rows = [
        make_shipment(lane="A → Z", trips=9, kg=9000.0),
        make_shipment(lane="C → Z", trips=5),
        make_shipment(lane="B → Z", trips=5),
    ]
    assert get_status_by_lane(collect_panel(spark, rows, top_n=2)) == {
        "A → Z": "light",
        "B → Z": "kept",
    }


def test_exclusion_thresholds_are_strict_and_ignore_null_statistics(spark):
    rows = [
        *make_lane_series("ten tonnes → Z", [100, 100, 100], kg=10_000.0),
        *make_lane_series("no trips → Z", [100, 100, 100], trips=0),
        *make_lane_series("one wild change → Z", [100, 900]),
        *make_lane_series("two wild changes → Z", [100, 900, 100]),
    ]
    status_by_lane = get_status_by_lane(collect_panel(spark, rows))
    assert {lane for lane in status_by_lane if status_by_lane[lane] != "kept"} == {
        "two wild changes → Z"
    }


def test_lane_gap_nulls_two_changes_but_globally_missing_month_is_skipped(spark):
    rows = make_lane_series("A → Z", [100, 101, None, 103, 104, None, 106])
    rows += make_lane_series("B → Z", [100, 101, 102, 103, 104, None, 106])
    expected = [month(1), month(4), month(6)]
    lane_months_df = make_lane_months(spark, rows)
    for panel_df in (
        basket.build_basket_panel(lane_months_df),
        moves.build_network_panel(lane_months_df),
    ):
        changes_df = panel_df.filter("lane = 'A → Z' AND change IS NOT NULL")
        assert lanes.collect_distinct_months(changes_df) == expected


def test_factor_is_interpolated_median_of_log_changes(spark):
    changes = {"A → Z": 0.01, "B → Z": 0.02, "C → Z": 0.04, "D → Z": 0.30}
    rows = [
        row
        for lane, change in changes.items()
        for row in make_lane_series(lane, prices_from_log_changes([change]))
    ]
    outlier = collect_panel(spark, rows)["D → Z", month(1)]
    assert (outlier["factor"], outlier["residual"]) == pytest.approx((0.03, 0.27))

    leave_one_out_df = scenarios.compute_leave_one_out_residuals(
        basket.build_basket_panel(make_lane_months(spark, rows))
    )
    assert leave_one_out_df.filter(
        "lane = 'D → Z'"
    ).first().residual_without == pytest.approx(0.28)


def test_z_scores_use_only_prior_residuals(spark):
    histories = {
        "noisy": [-0.05] * 6 + [0.05] * 6,
        "quiet": [0.0] * 12,
        "young": [0.0] * 11,
        "late": [None] + [0.0] * 12,
    }
    rows = [
        (lane, step, residual)
        for lane, history in histories.items()
        for step, residual in enumerate([*history, 0.10, 9.0])
    ]
    panel_df = spark.createDataFrame(rows, "lane string, step int, residual double")

    def collect_z_scores(**options) -> dict:
        scored_df = scores.with_robust_z_score(panel_df, **options).filter(
            "residual = 0.10"
        )
        return {row.lane: row.z for row in scored_df.collect()}

    expected = {"noisy": 1.349, "quiet": 3.3725, "young": None, "late": 3.3725}
    assert collect_z_scores() == pytest.approx(expected)
    assert collect_z_scores(voided_by=isnull("residual")) == pytest.approx(
        expected | {"late": None}
    )


def test_vintage_keeps_inactive_lane_until_outranked(spark):
    rows = make_lane_series("early → Z", [100, None, None], trips=10)
    rows += make_lane_series("growing → Z", [100, 100, 100], trips=4)
    vintages = [month(0), month(1), month(2)]
    panels_df = scenarios.build_vintage_panels(
        make_lane_months(spark, rows), vintages, IndexRules(top_n=1)
    )
    top_lanes = (
        basket.filter_latest_period(panels_df)
        .orderBy("vintage")
        .select("lane", "month_key")
        .collect()
    )
    assert top_lanes == [
        ("early → Z", month(0)),
        ("early → Z", month(0)),
        ("growing → Z", month(2)),
    ]


def test_large_watchlist_returns_all_matching_routes(spark):
    lane_months_df = make_lane_months(
        spark, [make_shipment(lane=f"PORT → {town}") for town in ("7", "70", "119")]
    )
    watchlist = [{"route_id": i, "pattern": f"port.* {i}$"} for i in range(120)]
    routes_df = routes.aggregate_routes(
        lane_months_df, make_df(spark, "route_watch", watchlist)
    )
    assert sorted(row.route_id for row in routes_df.collect()) == [7, 70, 119]
