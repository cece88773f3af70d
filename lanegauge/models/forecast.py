"""One-month-ahead lane rate forecasts, modelled as the market level plus a lane premium.

A lane's latest rate is dominated by noise from its load mix. Its premium over the market is much
more stable, and the market level is estimated across all lanes.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    element_at,
    exp,
    explode,
    greatest,
    least,
    log,
    map_from_entries,
    reverse,
    size,
    transform,
    try_element_at,
)

from lanegauge.cluster import materialize
from lanegauge.functions.binding import let
from lanegauge.functions.months import month_map
from lanegauge.functions.robust import array_median
from lanegauge.models.series import build_lane_rate_series
from lanegauge.operators.lanes import collect_distinct_months
from lanegauge.operators.moves import (
    with_log_change,
    compute_market_factor,
    with_month_step,
)
from lanegauge.rules import IndexRules

_MEDIAN_WINDOW_MONTHS = 9
_MAX_MEDIAN_DEVIATION = 0.15
_SMOOTHING_ALPHA = 0.25


def forecast_rates(
    lane_months: DataFrame, backtest_months: int = 6, rules: IndexRules = IndexRules()
) -> DataFrame:
    """Forecast next month's lane rates and backtest on the last ``backtest_months`` months.

    Each forecast uses only months before its target. ``naive`` is the last rate before the target.
    """
    lane_months = materialize(lane_months.select("month_key", "lane", "rate"))
    observed_months = collect_distinct_months(lane_months)
    factors = dict(
        compute_market_factor(
            materialize(with_log_change(with_month_step(lane_months, observed_months)))
        ).collect()
    )
    levels = list(accumulate(factors[month] or 0.0 for month in observed_months))
    level_by_month = month_map(
        dict(zip(observed_months, levels, strict=True)), "double"
    )

    months = [*observed_months, *map(_next_month, observed_months[-1:])]
    target_indices = range(max(len(observed_months) - backtest_months, 1), len(months))
    market_forecasts = month_map(
        {
            months[i]: _extrapolate_with_drift(months, levels[:i])
            for i in target_indices
        },
        "double",
    )

    def compute_premium(entry: Column) -> Column:
        return log(entry["rate"]) - level_by_month[entry["month_key"]]

    target_month = col("month_key")
    prior_rates = F.filter("rates", lambda entry: entry["month_key"] < target_month)
    premiums = transform("earlier", compute_premium)
    return (
        build_lane_rate_series(lane_months, rules.min_history)
        .select("*", explode(market_forecasts).alias("month_key", "market"))
        .withColumn("earlier", prior_rates)
        .filter(size("earlier") >= rules.min_history)
        .select(
            "month_key",
            "lane",
            try_element_at(map_from_entries("rates"), target_month).alias("actual"),
            element_at("earlier", -1)["rate"].alias("naive"),
            exp(col("market") + let(premiums, _smooth_exponentially)).alias("forecast"),
        )
    )


def _smooth_exponentially(premiums: Column) -> Column:
    """Apply exponential smoothing, clipping each premium to a band around the recent median."""

    def smooth_from_median(median: Column) -> Column:
        def update(smoothed: Column, premium: Column) -> Column:
            clipped = greatest(
                least(premium, median + _MAX_MEDIAN_DEVIATION),
                median - _MAX_MEDIAN_DEVIATION,
            )
            return smoothed + _SMOOTHING_ALPHA * (clipped - smoothed)

        return aggregate(premiums, median, update)

    return let(
        array_median(F.slice(reverse(premiums), 1, _MEDIAN_WINDOW_MONTHS)),
        smooth_from_median,
    )


def _extrapolate_with_drift(months: Sequence[int], levels: Sequence[float]) -> float:
    """Extrapolate ``levels`` to the next entry of ``months`` using the average monthly drift."""
    first, last, target = (
        _month_number(months[i]) for i in (0, len(levels) - 1, len(levels))
    )
    drift = (levels[-1] - levels[0]) / max(last - first, 1)
    return levels[-1] + drift * (target - last)


def _month_number(month_key: int) -> int:
    return month_key // 100 * 12 + month_key % 100 - 1


def _next_month(month_key: int) -> int:
    year, month = divmod(_month_number(month_key) + 1, 12)
    return year * 100 + month + 1
