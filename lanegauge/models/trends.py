"""Per-lane linear regressions against time and against the market factor."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    element_at,
    exp,
    flatten,
    isnotnull,
    log,
    regr_intercept,
    regr_slope,
    size,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
)

from lanegauge.functions.binding import expand_struct, let
from lanegauge.functions.months import month_ordinal
from lanegauge.functions.robust import array_median
from lanegauge.models.series import build_lane_rate_series
from lanegauge.rules import IndexRules

# A regressor with a range below this is treated as constant, to allow for rounding error.
_MIN_FACTOR_RANGE = 1e-9


def fit_theil_sen_trends(
    lane_months: DataFrame, rules: IndexRules = IndexRules()
) -> DataFrame:
    """Estimate annual growth and the current trend rate by Theil-Sen for lanes with enough history.

    Pairwise slopes are computed within each lane's row; the number of months bounds their count.
    """

    def to_point(entry: Column) -> Column:
        time = month_ordinal(entry["month_key"])
        log_rate = log(entry["rate"])
        return struct(time.alias("t"), log_rate.alias("y"))

    def fit(points: Column) -> Column:
        def pairwise_slopes(later: Column, index: Column) -> Column:
            return transform(
                F.slice(points, 1, index),
                lambda earlier: (later["y"] - earlier["y"])
                / (later["t"] - earlier["t"]),
            )

        def build_trend(slope: Column) -> Column:
            last_time = element_at(points, -1)["t"]
            projected = transform(
                points, lambda point: point["y"] + slope * (last_time - point["t"])
            )
            return struct(
                exp(12 * slope).alias("annual_growth"),
                exp(array_median(projected)).alias("trend_rate"),
            )

        return let(
            array_median(flatten(transform(points, pairwise_slopes))), build_trend
        )

    return build_lane_rate_series(lane_months, rules.min_history).select(
        "lane",
        size("rates").cast("bigint").alias("months"),
        expand_struct(let(transform("rates", to_point), fit)),
    )


def fit_factor_betas(panel: DataFrame, rules: IndexRules = IndexRules()) -> DataFrame:
    """Regress each lane's changes on the market factor; the fit is null for a constant factor."""
    lane_window = Window.partitionBy("lane")
    has_variance = (
        F.max("factor").over(lane_window) - F.min("factor").over(lane_window)
        >= _MIN_FACTOR_RANGE
    )
    fitted = panel.filter(isnotnull("change")).withColumns(
        {
            "alpha": when(
                has_variance, regr_intercept("change", "factor").over(lane_window)
            ),
            "beta": when(
                has_variance, regr_slope("change", "factor").over(lane_window)
            ),
        }
    )
    residual = col("change") - col("alpha") - col("beta") * col("factor")
    lane_fits = fitted.groupBy("lane").agg(
        count("*").alias("months"),
        F.max("alpha").alias("alpha"),
        F.max("beta").alias("beta"),
        sqrt(try_divide(F.sum(residual * residual), count("*") - 2)).alias(
            "residual_sd"
        ),
    )
    return lane_fits.filter(col("months") >= rules.min_history)
