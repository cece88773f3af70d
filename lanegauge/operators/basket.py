"""Build the published index from the top lanes, excluding low-density and volatile ones.

The filters apply in that order over the full history, and excluded lanes are not replaced. After
top-lane selection, each index run has at most ``top_n`` rows per calendar month and needs no
further shuffle. ``run_keys`` lists the columns that identify a run when several are computed
together, such as one per vintage.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    exp,
    flatten,
    inline,
    lit,
    map_from_entries,
    map_keys,
    median,
    posexplode,
    size,
    sort_array,
    struct,
    try_divide,
    try_element_at,
    when,
)

from lanegauge.cluster import materialize
from lanegauge.functions.binding import expand_struct
from lanegauge.functions.months import month_window, month_label
from lanegauge.functions.numbers import density, round_half_even, total, sum_columns
from lanegauge.operators.moves import (
    is_low_density,
    lane_volatility,
    with_log_change,
    published_change_columns,
)
from lanegauge.operators.scores import with_robust_z_score
from lanegauge.rules import IndexRules
from lanegauge.scale.ranking import top_k_per_group, with_global_rank
from lanegauge.schema import LANE_METRICS

KEPT = "kept"
LIGHT = "light"
VOLATILE = "volatile"
OUTSIDE_TOP = "outside_top"

# Lane-month metrics required to build the basket.
MONTHLY_METRICS = ["trips", "kg", "rate", "density"]


def is_in_basket() -> Column:
    """Return whether a panel row's lane passed every basket filter."""
    return col("status") == KEPT


def build_lane_histories(
    lane_months: DataFrame, run_keys: Sequence[str] = ()
) -> DataFrame:
    """Return one row per lane with total ``trips`` and ``kg`` and a ``months`` map of metrics."""
    month_entry = struct("month_key", struct(*MONTHLY_METRICS))
    return lane_months.groupBy(*run_keys, "lane").agg(
        *sum_columns("trips", "kg"),
        map_from_entries(collect_list(month_entry)).alias("months"),
    )


def select_top_lanes(
    lanes: DataFrame, top_n: int, run_keys: Sequence[str] = ()
) -> DataFrame:
    """Keep each run's ``top_n`` lanes by trips, adding ``trips_rank`` if ``run_keys`` is given."""
    if run_keys:
        return top_k_per_group(
            lanes, run_keys, _order_by_trips_desc(), top_n, "trips_rank"
        )
    return lanes.orderBy(*_order_by_trips_desc()).limit(top_n)


def build_lane_month_grid(
    candidates: DataFrame, min_density: Column | float, run_keys: Sequence[str] = ()
) -> DataFrame:
    """Explode the top lanes' histories to one row per axis month, with nulls for missing months.

    The axis is the sorted months of all lanes not flagged ``light`` (low density). ``step`` is the
    1-based position on the axis, and ``is_latest`` flags the last month.
    """
    low_density = is_low_density(density(col("kg"), col("trips")), min_density)
    observed_months = flatten(collect_list(when(~low_density, map_keys("months"))))
    runs = candidates.groupBy(*run_keys).agg(
        collect_list(struct("lane", low_density.alias("light"), "months")).alias(
            "lanes"
        ),
        sort_array(array_distinct(observed_months)).alias("axis"),
    )
    exploded = runs.select(*run_keys, "axis", inline("lanes")).select(
        "*", posexplode("axis").alias("offset", "month_key")
    )
    step = col("offset") + 1
    month_metrics = try_element_at("months", col("month_key"))
    return exploded.select(
        *run_keys,
        "lane",
        "light",
        "month_key",
        step.alias("step"),
        (step == size("axis")).alias("is_latest"),
        expand_struct(month_metrics),
    )


def decompose_changes(
    grid: DataFrame, max_volatility: Column | float, run_keys: Sequence[str] = ()
) -> DataFrame:
    """Add each lane's ``status``, and decompose basket lanes' changes into factor and residual.

    Excluded lanes stay in the panel so that they can be reported. ``has_moves`` flags the months
    in which any lane that passed the density filter has a non-null change.
    """
    lane_keys = [*run_keys, "lane"]
    by_month = Window.partitionBy(*run_keys, "month_key")
    meets_density = ~col("light")
    status = when(~meets_density, LIGHT).when(
        col("volatility") > max_volatility, VOLATILE
    )
    basket_change = when(is_in_basket(), col("change"))
    return (
        with_log_change(grid, lane_keys)
        .withColumn("volatility", when(meets_density, lane_volatility(lane_keys)))
        .withColumn("status", status.otherwise(KEPT))
        .withColumns(
            {
                "factor": median(basket_change).over(by_month),
                "has_moves": count(when(meets_density, col("change"))).over(by_month)
                > 0,
            }
        )
        .withColumn("residual", basket_change - col("factor"))
    )


def build_basket_panel(
    lane_months: DataFrame,
    rules: IndexRules = IndexRules(),
    run_keys: Sequence[str] = (),
) -> DataFrame:
    """Build the unrounded, full-history index panel with one row per top lane and axis month."""
    return _build_panel_from_histories(
        build_lane_histories(lane_months, run_keys), rules, run_keys
    )


def with_shadow_scores(
    panel: DataFrame, rules: IndexRules = IndexRules(), run_keys: Sequence[str] = ()
) -> DataFrame:
    """Add robust z-scores for the basket lanes.

    If a lane has no residual in a month where other lanes have changes, its later scores are null.
    """
    is_gap = col("has_moves") & col("residual").isNull()
    return with_robust_z_score(panel, rules, [*run_keys, "lane"], voided_by=is_gap)


def filter_latest_period(panel: DataFrame) -> DataFrame:
    """Keep each run's last axis month, including lanes with no freight in that month."""
    return panel.filter("is_latest")


def build_lane_snapshot(
    scored_panel: DataFrame, run_keys: Sequence[str] = ()
) -> DataFrame:
    """Select and round the published columns of a scored panel."""
    return scored_panel.select(
        *run_keys,
        "month_key",
        col("step").cast("bigint").alias("months_available"),
        "lane",
        "status",
        round_half_even(100 * col("factor"), 1).alias("factor_pct"),
        *published_change_columns(),
        "trips",
        round_half_even(col("density"), 1).alias("density"),
        round_half_even(col("z"), 2).alias("z"),
    )


def build_index_documents(
    snapshot: DataFrame, run_keys: Sequence[str] = ()
) -> DataFrame:
    """Aggregate a snapshot into one nested document per month, listing excluded lanes by reason."""

    def collect_by_status(status: str, value: Column) -> Column:
        return sort_array(collect_list(when(col("status") == status, value)))

    return snapshot.groupBy(*run_keys, "month_key").agg(
        month_label(col("month_key")).alias("month"),
        F.max("months_available").alias("months_available"),
        collect_by_status(LIGHT, col("lane")).alias("light_lanes"),
        collect_by_status(VOLATILE, col("lane")).alias("volatile_lanes"),
        F.max("factor_pct").alias("factor_pct"),
        collect_by_status(KEPT, struct("lane", *LANE_METRICS)).alias("lanes"),
    )


def get_monthly_factors(panel: DataFrame, run_keys: Sequence[str] = ()) -> DataFrame:
    """Return the market factor and number of contributing lanes for each axis month."""
    return panel.groupBy(*run_keys, "month_key").agg(
        F.max("step").cast("bigint").alias("months_available"),
        count("residual").alias("lanes"),
        F.max("factor").alias("factor"),
    )


def with_price_level(factors: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Chain each series of monthly log factors into a price ``level`` with base 100."""
    cumulative_factor = F.sum("factor").over(month_window().partitionBy(*keys))
    return factors.withColumn("level", 100 * exp(coalesce(cumulative_factor, lit(0.0))))


def explain_selection(
    lane_months: DataFrame, rules: IndexRules = IndexRules()
) -> DataFrame:
    """Report each lane's rank by trips and which filter, if any, excluded it from the basket."""
    histories = materialize(build_lane_histories(lane_months))
    volumes = histories.select(
        "lane", "trips", density(col("kg"), col("trips")).alias("density")
    )
    ranked = with_global_rank(volumes, _order_by_trips_desc(), "trips_rank")
    candidates = filter_latest_period(_build_panel_from_histories(histories, rules))
    top_n_statuses = candidates.select("lane", "volatility", "status")
    # If every top lane is low-density, the axis and panel are empty, so default the status to LIGHT.
    status = when(col("trips_rank") > rules.top_n, OUTSIDE_TOP).otherwise(
        coalesce("status", lit(LIGHT))
    )
    return ranked.join(broadcast(top_n_statuses), "lane", "left").select(
        "lane", "trips", "trips_rank", "density", "volatility", status.alias("status")
    )


def compute_market_coverage(
    lane_months: DataFrame, rules: IndexRules = IndexRules()
) -> DataFrame:
    """Compute the basket's share of each month's eligible trips and pesos paid."""
    lane_months = materialize(lane_months)
    basket_lanes = filter_latest_period(build_basket_panel(lane_months, rules)).filter(
        is_in_basket()
    )
    basket_flags = basket_lanes.select("lane", lit(True).alias("in_basket"))

    def basket_share(col_name: str) -> Column:
        basket_total = total(when(col("in_basket"), col(col_name)))
        return try_divide(basket_total, F.sum(col_name)).alias(f"{col_name}_share")

    grouped_by_month = lane_months.join(
        broadcast(basket_flags), "lane", "left"
    ).groupBy("month_key")
    return grouped_by_month.agg(
        count("*").alias("lanes"),
        count("in_basket").alias("basket_lanes"),
        basket_share("trips"),
        basket_share("paid"),
    )


def _build_panel_from_histories(
    histories: DataFrame, rules: IndexRules, run_keys: Sequence[str] = ()
) -> DataFrame:
    grid = build_lane_month_grid(
        select_top_lanes(histories, rules.top_n, run_keys), rules.min_density, run_keys
    )
    return decompose_changes(grid, rules.max_volatility, run_keys)


def _order_by_trips_desc() -> list[Column]:
    return [desc("trips"), asc("lane")]
