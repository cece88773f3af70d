"""Test outlier flagging and clipping against brute-force results, for small groups and hot keys."""

import math
from statistics import median

import numpy as np
import pytest

from lanegauge.plans import quality
from lanegauge.plans.quality_sql import ROW_RATE_OUTLIERS
from tests.brute_force import pooled_rate, table
from tests.builders import make_shipment, write_tables
from tests.comparing import assert_same_rows, run_sql


def expected_clipped_rows(data_dir: str) -> list[dict]:
    lane_rows_pdf = table(data_dir, "lane_rows", "kg > 0")[
        ["month_key", "lane", "paid", "kg", "km"]
    ]
    lane_rows_pdf["x"] = np.log(
        lane_rows_pdf.paid / (lane_rows_pdf.kg / 1000 * lane_rows_pdf.km)
    )
    expected = []
    for (month_key, lane), group_pdf in lane_rows_pdf.groupby(["month_key", "lane"]):
        inliers_pdf, num_rounds = group_pdf, 0
        while len(inliers_pdf) >= 5:
            abs_deviation = (inliers_pdf.x - median(inliers_pdf.x)).abs()
            is_inlier = 0.6745 * abs_deviation / max(median(abs_deviation), 0.02) <= 3.5
            if is_inlier.all():
                break
            inliers_pdf = inliers_pdf[is_inlier]
            num_rounds = num_rounds + 1
        counts = {
            "row_count": len(group_pdf),
            "kept_rows": len(inliers_pdf),
            "rounds": num_rounds,
        }
        rates = {
            "raw_rate": pooled_rate(group_pdf),
            "clipped_rate": pooled_rate(inliers_pdf),
        }
        expected.append({"month_key": month_key, "lane": lane, **counts, **rates})
    return expected


@pytest.mark.usefixtures("either_limits")
def test_iterative_clipping_removes_masked_outliers(spark, tmp_path):
    skewed_rates = [100 * math.exp(1e-4 * 1.6**i) for i in range(24)]
    rates_by_lane = {
        "A → B": skewed_rates,
        "C → D": skewed_rates[12:],
        "E → F": [100] * 30,
        "G → H": [1, 1, 1, 900],
    }
    rows = [
        make_shipment(lane=lane, rate=rate)
        for lane, rates in rates_by_lane.items()
        for rate in rates
    ]
    data_dir = write_tables(tmp_path, shipments=rows)
    expected = expected_clipped_rows(data_dir)
    assert max(row["rounds"] for row in expected) > 1
    assert_same_rows(quality.clipped_lane_rates(spark, data_dir), expected)


@pytest.mark.usefixtures("tight_limits")
def test_hot_key_outliers_match_reference_results(spark, tmp_path):
    rng = np.random.default_rng(11)
    log_rates = {
        "heavy tails": 5 + 0.05 * rng.standard_t(2, 1001),
        "skewed": 0.1 * rng.lognormal(sigma=1.2, size=600),
        "ties": rng.choice([-9.0, -0.1, 0.0, 0.0, 0.1, 0.2], 200),
        "two clumps": np.repeat([1.0, 2.0], 20),
    }
    rows = [
        make_shipment(lane=f"{name} → Z", rate=math.exp(x))
        for name, xs in log_rates.items()
        for x in xs
    ]
    data_dir = write_tables(tmp_path, shipments=rows)
    assert_same_rows(
        quality.clipped_lane_rates(spark, data_dir), expected_clipped_rows(data_dir)
    )
    outliers_df = quality.row_rate_outliers(spark, data_dir)
    assert_same_rows(outliers_df, run_sql(ROW_RATE_OUTLIERS, data_dir))
