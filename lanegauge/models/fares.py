"""Log-linear regression of trip fares on distance, load and time.

A single aggregation reduces each vehicle class to a mean vector and a covariance matrix. These are
sufficient statistics for least squares, so a class's rows are never collected into one task.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    covar_pop,
    exp,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    try_divide,
    when,
)

from lanegauge.cluster import materialize, register_pickle_by_value
from lanegauge.functions.months import month_ordinal
from lanegauge.functions.numbers import density
from lanegauge.scale.skew import join_lookup

register_pickle_by_value(__name__)

_FEATURES = ["log_km", "log_load", "elapsed"]
_VARIABLES = [*_FEATURES, "log_fare"]
_FIT_COLUMNS = [
    "intercept",
    "km_elasticity",
    "load_elasticity",
    "monthly_trend",
    "rmse",
]
_PASSTHROUGH_COLUMNS = [
    "month_key",
    "vehicle_config",
    "origin_name",
    "dest_name",
    "trips",
    "kg",
    "km",
    "paid",
]

# Below these thresholds, a feature is constant or collinear up to rounding error.
_MIN_VARIANCE = 1e-20
_MIN_INDEPENDENCE = 1e-11

# Ridge prior: poorly identified slopes shrink towards a flat price per tonne-kilometre.
_PRIOR_SLOPES = np.array([1.0, 1.0, 0.0])
_PRIOR_WEIGHT = 0.01
# Clip log residuals to this bound to limit the effect of a mistyped price on its lane's premium.
_MAX_SURPRISE = 0.5
_MAX_LOG_VALUE = 700.0


def fit_fares(shipments: DataFrame, min_rows: int = 30) -> DataFrame:
    """Fit a fare model per vehicle class. Load elasticity is 1 for pricing by weight, 0 by trip.

    The coefficients are null when the least-squares solution is not unique.
    """
    first_month, _ = _get_month_range(shipments)
    features_df = _add_regression_variables(shipments, first_month).where(
        isnotnull("vehicle_config")
    )
    class_moments = _compute_class_moments(features_df.where(_is_priced())).where(
        col("row_count") >= min_rows
    )
    fit_schema = ", ".join(f"{name} double" for name in _FIT_COLUMNS)
    return class_moments.mapInPandas(
        _fit_class_models, f"vehicle_config string, row_count bigint, {fit_schema}"
    )


def impute_paid(shipments: DataFrame) -> DataFrame:
    """Estimate ``paid`` for rows where it is null or zero, and for the last month's priced rows.

    The latter are held out of training and have ``role`` 'test'. The model has pooled slopes, an
    intercept per vehicle class and a premium per lane, shrunk towards zero for lanes with few rows.
    """
    first_month, last_month = _get_month_range(shipments)
    features_df = _add_regression_variables(shipments, first_month)
    is_held_out = col("month_key") == last_month
    training_df = features_df.where(_is_priced() & ~is_held_out)
    is_unpaid = coalesce("paid", lit(0.0)) == 0
    scoring_df = features_df.where(is_unpaid | (_is_priced() & is_held_out))
    output_columns = [
        when(is_unpaid, "unpaid").otherwise("test").alias("role"),
        *_PASSTHROUGH_COLUMNS,
    ]

    class_moments = materialize(_compute_class_moments(training_df))
    if class_moments.isEmpty():
        return scoring_df.select(
            *output_columns, lit(None).cast("double").alias("estimate")
        ).limit(0)
    slopes, global_intercept = _fit_pooled_model(class_moments)

    def apply_slopes(features: Iterable[Column]) -> Column:
        return sum(
            float(slope) * feature
            for slope, feature in zip(slopes, features, strict=True)
        )

    *mean_features, mean_fare = (
        col("means")[index] for index in range(len(_VARIABLES))
    )
    class_intercept = mean_fare - apply_slopes(mean_features)
    intercepts = class_moments.select("vehicle_config", class_intercept.alias("base"))
    predicted = coalesce("base", lit(global_intercept)) + apply_slopes(
        map(col, _FEATURES)
    )

    lane_keys = ["origin_name", "dest_name"]
    clipped_residual = _clamp(col("log_fare") - predicted, _MAX_SURPRISE)
    premiums = (
        join_lookup(
            training_df.dropna(subset=lane_keys), intercepts, ["vehicle_config"], "left"
        )
        .groupBy(*lane_keys)
        .agg((F.sum(clipped_residual) / (count("*") + 1)).alias("premium"))
    )
    with_intercepts = join_lookup(scoring_df, intercepts, ["vehicle_config"], "left")
    log_estimate = log("trips") + predicted + coalesce("premium", lit(0.0))
    return join_lookup(with_intercepts, premiums, lane_keys, "left").select(
        *output_columns, exp(_clamp(log_estimate, _MAX_LOG_VALUE)).alias("estimate")
    )


def _get_month_range(shipments: DataFrame) -> tuple[int, int]:
    first, last = shipments.agg(F.min("month_key"), F.max("month_key")).collect()[0]
    return first or 0, last or 0


def _add_regression_variables(shipments: DataFrame, first_month: int) -> DataFrame:
    valid_df = shipments.where("trips > 0 AND kg > 0 AND km > 0 AND liquid_trips = 0")
    return valid_df.withColumns(
        {
            "log_km": log("km"),
            "log_load": log(density(col("kg"), col("trips"))),
            "elapsed": month_ordinal(col("month_key"))
            - month_ordinal(lit(first_month)),
            "log_fare": log(try_divide("paid", "trips")),
        }
    )


def _is_priced() -> Column:
    return (col("paid") > 0) & (col("zero_value_trips") == 0)


def _compute_class_moments(df: DataFrame) -> DataFrame:
    # Sort each pair so that Spark deduplicates the symmetric entries of the covariance matrix.
    covariances = [covar_pop(*sorted((a, b))) for a in _VARIABLES for b in _VARIABLES]
    return df.groupBy("vehicle_config").agg(
        count("*").alias("row_count"),
        array(*map(avg, _VARIABLES)).alias("means"),
        array(*covariances).alias("covariance"),
    )


def _fit_pooled_model(class_moments: DataFrame) -> tuple[np.ndarray, float]:
    """Return the pooled within-class slopes and the fallback intercept for unseen classes."""
    num_vars = len(_VARIABLES)
    row_count = col("row_count")
    means = [
        F.sum(row_count * col("means")[index]) / F.sum(row_count)
        for index in range(num_vars)
    ]
    cross_products = [
        F.sum(row_count * col("covariance")[index])
        for index in range(num_vars * num_vars)
    ]
    means, cross_products = class_moments.agg(
        array(*means), array(*cross_products)
    ).collect()[0]

    within_scatter = np.reshape(cross_products, (num_vars, num_vars))
    ridge = _PRIOR_WEIGHT * np.eye(len(_FEATURES))
    slopes = np.linalg.solve(
        within_scatter[:-1, :-1] + ridge,
        within_scatter[:-1, -1] + ridge @ _PRIOR_SLOPES,
    )
    return slopes, float(means[-1] - slopes @ means[:-1])


def _fit_class_models(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        fits = map(_solve_least_squares, batch.pop("means"), batch.pop("covariance"))
        yield batch.join(pd.DataFrame(fits, batch.index, _FIT_COLUMNS, dtype=float))


def _solve_least_squares(
    means: np.ndarray, covariance: np.ndarray
) -> list[float | None]:
    covariance = covariance.reshape(len(_VARIABLES), -1)
    feature_cov = covariance[:-1, :-1]
    target_cov = covariance[:-1, -1]
    variances = feature_cov.diagonal()
    if variances.min() < _MIN_VARIANCE:
        return [None] * len(_FIT_COLUMNS)
    correlation = feature_cov / np.sqrt(np.outer(variances, variances))
    if np.linalg.eigvalsh(correlation)[0] < _MIN_INDEPENDENCE:
        return [None] * len(_FIT_COLUMNS)
    slopes = np.linalg.solve(feature_cov, target_cov)
    residual_variance = max(covariance[-1, -1] - slopes @ target_cov, 0.0)
    return [means[-1] - slopes @ means[:-1], *slopes, np.sqrt(residual_variance)]


def _clamp(value: Column, bound: float) -> Column:
    return greatest(least(value, lit(bound)), lit(-bound))
