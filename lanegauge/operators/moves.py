"""Monthly rate changes for any number of lanes, decomposed into a market factor and a residual.

Changes are measured along a month *axis*: the months in which at least one lane has freight. A
month that is missing for all lanes is skipped, so the change spans it. A month missing for only
some lanes is not skipped, and their changes for that month and the next are null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    coalesce,
    col,
    lag,
    lit,
    log,
    stddev_samp,
    when,
)

from lanegauge.cluster import materialize
from lanegauge.functions.months import month_array
from lanegauge.functions.numbers import density, round_half_even
from lanegauge.operators.lanes import collect_distinct_months
from lanegauge.rules import IndexRules
from lanegauge.scale.quantiles import compute_exact_quantiles
from lanegauge.scale.ranking import top_k_per_group


def with_month_step(lane_months: DataFrame, axis_months: Sequence[int]) -> DataFrame:
    """Add ``step``, the month's 1-based position in ``axis_months``."""
    step = array_position(month_array(axis_months), col("month_key")).cast("int")
    return lane_months.withColumn("step", step)


def with_observed_month_step(lane_months: DataFrame) -> DataFrame:
    """Add ``step`` over the months present in the input, materializing it to avoid recomputation."""
    lane_months = materialize(lane_months)
    return with_month_step(lane_months, collect_distinct_months(lane_months))


def previous_month_value(
    column: Column | str, keys: Sequence[str] = ("lane",)
) -> Column:
    """Return a series' value in the previous axis month, or null if it has no row for that month."""
    series_window = Window.partitionBy(*keys).orderBy("step")
    is_consecutive = lag("step").over(series_window) == col("step") - 1
    return when(is_consecutive, lag(column).over(series_window))


def with_log_change(panel: DataFrame, keys: Sequence[str] = ("lane",)) -> DataFrame:
    """Add ``change``, the difference in log rate from the previous axis month."""
    return panel.withColumn(
        "change", log("rate") - log(previous_month_value("rate", keys))
    )


def is_low_density(lane_density: Column, min_density: Column | float) -> Column:
    """Return whether a lane's density is too low for its rate to be reliable; false if null."""
    return coalesce(lane_density < min_density, lit(False))


def lane_volatility(keys: Sequence[str] = ("lane",)) -> Column:
    """Return the sample standard deviation of a lane's changes; null with fewer than two."""
    return stddev_samp("change").over(Window.partitionBy(*keys))


def exclude_low_density_lanes(lane_months: DataFrame, min_density: float) -> DataFrame:
    """Remove the lanes that average under ``min_density`` tonnes per trip over the full history."""
    by_lane = Window.partitionBy("lane")
    overall_density = density(F.sum("kg").over(by_lane), F.sum("trips").over(by_lane))
    flagged = lane_months.withColumn(
        "_light", is_low_density(overall_density, min_density)
    )
    return flagged.filter(~col("_light")).drop("_light")


def exclude_volatile_lanes(changes: DataFrame, max_volatility: float) -> DataFrame:
    """Remove the lanes whose volatility exceeds ``max_volatility``, keeping those where it is null."""
    is_volatile = coalesce(lane_volatility() > max_volatility, lit(False))
    return (
        changes.withColumn("_volatile", is_volatile)
        .filter(~col("_volatile"))
        .drop("_volatile")
    )


def compute_market_factor(changes: DataFrame) -> DataFrame:
    """Compute each month's ``factor``: the exact, unweighted median change across all lanes."""
    return compute_exact_quantiles(changes, ["month_key"], "change", {"factor": 0.5})


def with_residual(changes: DataFrame) -> DataFrame:
    """Add the month's ``factor`` and each row's ``residual``, its change minus the factor."""
    changes = materialize(changes)
    monthly_factors = broadcast(compute_market_factor(changes))
    joined = changes.join(monthly_factors, "month_key", "left")
    return joined.withColumn("residual", col("change") - col("factor"))


def build_network_panel(
    lane_months: DataFrame, rules: IndexRules = IndexRules()
) -> DataFrame:
    """Build a panel of all lanes that pass the density and volatility filters, at any volume."""
    changes = with_log_change(
        with_observed_month_step(
            exclude_low_density_lanes(lane_months, rules.min_density)
        )
    )
    return with_residual(exclude_volatile_lanes(changes, rules.max_volatility))


def published_change_columns() -> list[Column]:
    """Return the rounded rate, change and residual columns. Percentages are 100 times log changes."""
    return [
        round_half_even(col("rate"), 1).alias("rate"),
        round_half_even(100 * col("change"), 1).alias("change_pct"),
        round_half_even(100 * col("residual"), 1).alias("residual_pct"),
    ]


def get_monthly_top_movers(panel: DataFrame, k: int = 5) -> DataFrame:
    """Return each month's top ``k`` lanes by absolute rounded residual, breaking ties by name."""
    changes = panel.filter(col("change").isNotNull()).select(
        "month_key", "lane", *published_change_columns()
    )
    sort_order = [F.abs("residual_pct").desc(), "lane"]
    return top_k_per_group(changes, ["month_key"], sort_order, k, "position")
