"""Test the statistical models against brute-force implementations and held-out months."""

import math
from itertools import product

import numpy as np
import pandas as pd
import pytest

from lanegauge.models import bootstrap, comovement
from lanegauge.plans import modelling
from tests.brute_force import table
from tests.builders import month, make_lane_series, make_shipment, write_tables
from tests.comparing import assert_same_rows, to_sorted_records


def test_fixed_effects_level_is_null_for_disconnected_months(spark, tmp_path):
    rows = make_lane_series("A → B", [100, 110]) + make_lane_series(
        "C → D", [None, 50, 60]
    )
    rows += make_lane_series("E → F", [None, None, None, 70, 80])
    result = to_sorted_records(
        modelling.lane_month_effects(spark, write_tables(tmp_path, shipments=rows))
    )
    levels = [row["level"] for row in sorted(result, key=lambda row: row["month_key"])]
    assert levels == [
        pytest.approx(100),
        pytest.approx(110),
        pytest.approx(132),
        None,
        None,
    ]


def expected_median_polish(data_dir: str) -> list[dict]:
    rate_matrix = table(data_dir, "cells").pivot(
        index="lane", columns="month_key", values="rate"
    )
    rate_matrix = rate_matrix[rate_matrix.count(axis=1) >= 12].dropna(axis=1, how="all")
    month_effects = pd.Series(0.0, rate_matrix.columns)
    for _ in range(10):
        lane_effects = (np.log(rate_matrix) - month_effects).median(axis=1)
        month_effects = np.log(rate_matrix).sub(lane_effects, axis=0).median()
    return [
        {
            "lane": lane,
            "month_key": month_key,
            "rate": (
                None
                if math.isnan(rate_matrix.at[lane, month_key])
                else rate_matrix.at[lane, month_key]
            ),
            "fitted_rate": math.exp(lane_effects[lane] + month_effects[month_key]),
        }
        for lane, month_key in product(rate_matrix.index, rate_matrix.columns)
    ]


def test_zero_variance_components_are_dropped(spark, tmp_path):
    rates = [100 + i % 3 for i in range(15)]
    data_dir = write_tables(
        tmp_path,
        shipments=make_lane_series("A → B", rates) + make_lane_series("C → D", rates),
    )
    result = to_sorted_records(modelling.market_components(spark, data_dir))
    assert [row["component"] for row in result] == [1, 1]
    assert result[0]["variance_share"] == pytest.approx(1)


def test_fare_model_coefficients_are_null_when_rank_deficient(spark, tmp_path):
    def make_rows(vehicle, count, km_fn, kg_fn):
        return [
            make_shipment(
                month(i % 7), vehicle_config=vehicle, km=km_fn(i), kg=kg_fn(i)
            )
            for i in range(count)
        ]

    shipments = [
        *make_rows("one distance", 30, lambda i: 333.3, lambda i: 900.0 + i),
        *make_rows(
            "load follows distance", 30, lambda i: 300.0 + i, lambda i: 7.0 * (300 + i)
        ),
        *make_rows("too rare", 29, lambda i: 300.0 + i, lambda i: 900.0 + i * i),
    ]
    result = to_sorted_records(
        modelling.fare_model(spark, write_tables(tmp_path, shipments=shipments))
    )
    vehicles = [row.pop("vehicle_config") for row in result]
    assert vehicles == ["load follows distance", "one distance"]
    assert all(set(row.values()) == {30, None} for row in result)


def test_value_estimates_beat_flat_rate_baseline_on_held_out_month(spark, sample_dir):
    usable_pdf = table(
        sample_dir, "shipments", "trips > 0 AND kg > 0 AND km > 0 AND liquid_trips = 0"
    )
    priced_pdf = usable_pdf[(usable_pdf.paid > 0) & (usable_pdf.zero_value_trips == 0)]
    train_pdf = priced_pdf[priced_pdf.month_key < priced_pdf.month_key.max()]
    flat_rate = (train_pdf.paid / (train_pdf.kg / 1000 * train_pdf.km)).median()

    result_pdf = modelling.unpaid_value_estimate(spark, sample_dir).toPandas()
    test_pdf = result_pdf[result_pdf.role == "test"]
    assert len(test_pdf) == len(priced_pdf) - len(train_pdf)
    assert (result_pdf.role == "unpaid").sum() == (usable_pdf.paid.fillna(0) == 0).sum()
    assert np.isfinite(np.log(result_pdf.estimate)).all()
    baseline_error = (
        np.log(flat_rate * test_pdf.kg / 1000 * test_pdf.km / test_pdf.paid)
        .abs()
        .median()
    )
    assert (
        np.log(test_pdf.estimate / test_pdf.paid).abs().median() < 0.5 * baseline_error
    )


def test_value_estimates_require_training_data(spark, tmp_path):
    last_month_rows = [make_shipment(202102), make_shipment(202102, paid=0.0)]
    data_dir = write_tables(tmp_path, shipments=last_month_rows)
    assert modelling.unpaid_value_estimate(spark, data_dir).isEmpty()

    write_tables(tmp_path, shipments=[make_shipment(202101), *last_month_rows])
    estimates = [
        row.estimate
        for row in modelling.unpaid_value_estimate(spark, data_dir).collect()
    ]
    assert estimates == pytest.approx([make_shipment()["paid"]] * 2)


def test_forecasts_beat_naive_baseline(spark, sample_dir):
    backtest_pdf = modelling.lane_rate_forecast(spark, sample_dir).toPandas().dropna()
    errors = (
        np.log(backtest_pdf[["forecast", "naive"]].div(backtest_pdf.actual, axis=0))
        .abs()
        .mean()
    )
    assert len(backtest_pdf) >= 200
    assert errors.forecast < 0.85 * errors.naive


def test_peer_groups_are_compact_converged_and_deterministic(spark, sample_dir):
    result_df = modelling.lane_peer_groups(spark, sample_dir)
    lanes_pdf = result_df.toPandas()
    log_features = np.log(lanes_pdf[["trips", "mean_km", "density", "rate"]])
    points = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = points.groupby(lanes_pdf.peer_group).mean()
    squared_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )

    totals_pdf = table(sample_dir, "cells").groupby("lane")[["trips", "kg"]].sum()
    assert sorted(lanes_pdf.lane) == sorted(
        totals_pdf.query("trips > 0 and kg > 0").index
    )
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (squared_distances.argmin(axis=1) == lanes_pdf.peer_group).mean() >= 0.98
    assert (
        squared_distances[lanes_pdf.index, lanes_pdf.peer_group].sum()
        <= 0.5 * (points**2).to_numpy().sum()
    )
    assert_same_rows(modelling.lane_peer_groups(spark, sample_dir), result_df)


@pytest.mark.parametrize(
    "prices", [[], [5], [5, 5, 9], [5] * 40 + [5.001, 5.002, 5.003, 9000]]
)
def test_peer_group_count_matches_distinct_points_up_to_five(spark, tmp_path, prices):
    rows = [
        make_shipment(lane=f"A → {i}", rate=price) for i, price in enumerate(prices)
    ]
    result = to_sorted_records(
        modelling.lane_peer_groups(spark, write_tables(tmp_path, shipments=rows))
    )
    assert len(result) == len(prices)
    assert len({row["peer_group"] for row in result}) == len(set(prices))


@pytest.mark.usefixtures("either_limits")
def test_bootstrap_bounds_match_monte_carlo_resampling(spark):
    rng = np.random.default_rng(7)
    changes_by_month = {
        month(i): rng.normal(size=size) for i, size in enumerate([1, 2, 5, 6, 301, 400])
    }
    changes_by_month[month(9)] = np.repeat([0.0, 1.0], 60)
    rows = [
        (month_key, str(i), float(x))
        for month_key, xs in changes_by_month.items()
        for i, x in enumerate(xs)
    ]
    changes_df = spark.createDataFrame(
        [*rows, (month(10), "gap", None)],
        "month_key bigint, lane string, change double",
    )
    result = to_sorted_records(bootstrap.bootstrap_median_interval(changes_df))
    assert {row["month_key"] for row in result} == set(changes_by_month)
    for row in result:
        values = changes_by_month[row["month_key"]]
        medians = np.median(rng.choice(values, (20_000, len(values))), axis=1)
        bounds = np.quantile(medians, [0.03, 0.07, 0.93, 0.97], method="inverted_cdf")
        assert (row["lanes"], row["factor"]) == (len(values), np.median(values))
        assert (
            bounds[0] <= row["low"] <= bounds[1]
            and bounds[2] <= row["high"] <= bounds[3]
        )
    assert_same_rows(
        bootstrap.bootstrap_median_interval(changes_df.repartition(3)),
        result,
        tolerance=0,
    )


def test_correlations_are_independent_of_block_size(spark):
    rng = np.random.default_rng(3)
    rows = [
        (
            "PORT",
            f"town {town:02d}",
            month(i),
            0.5 if town == 0 else float(rng.normal()),
        )
        for town, i in product(range(15), range(14))
    ]
    panel_df = spark.createDataFrame(
        rows, "origin_name string, dest_name string, month_key bigint, residual double"
    )
    baseline = to_sorted_records(comovement.origin_correlations(panel_df))
    assert len(baseline) == math.comb(15, 2)
    assert all(
        (row["correlation"] is None) == (row["dest_a"] == "town 00") for row in baseline
    )
    assert_same_rows(comovement.origin_correlations(panel_df, block_size=2), baseline)


@pytest.mark.parametrize(
    "query",
    [
        modelling.lane_month_effects,
        modelling.market_components,
        modelling.unpaid_value_estimate,
    ],
)
def test_models_return_no_rows_for_empty_input(spark, empty_dir, query):
    assert to_sorted_records(query(spark, empty_dir)) == []
