"""Robust z-scores of residuals relative to each lane's own history."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    lit,
    size,
    when,
    zeroifnull,
)

from lanegauge.cluster import materialize
from lanegauge.functions.binding import expand_struct
from lanegauge.functions.months import month_map
from lanegauge.functions.robust import array_median_and_mad, robust_z_score
from lanegauge.rules import IndexRules
from lanegauge.scale.quantiles import compute_expanding_quantile


def with_robust_z_score(
    panel_df: DataFrame,
    rules: IndexRules = IndexRules(),
    keys: Sequence[str] = ("lane",),
    voided_by: Column | None = None,
) -> DataFrame:
    """Add ``past_median``, ``past_mad`` and ``z``, based on the lane's strictly earlier residuals.

    All three are null until the lane has ``rules.min_history`` residuals. Null residuals are
    skipped, but once a row matches ``voided_by``, the MAD and z are null for the lane's later rows.
    Each lane has one row per month, so window size is bounded by the number of months.
    """
    history_window = (
        Window.partitionBy(*keys)
        .orderBy("step")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_history_valid = (
        lit(True)
        if voided_by is None
        else count_if(voided_by).over(history_window) == 0
    )
    history = col("_history")
    history_stats = when(
        size(history) >= rules.min_history, array_median_and_mad(history)
    )
    z_score = robust_z_score(
        col("residual"), col("past_median"), col("past_mad"), rules.mad_floor
    )
    return (
        panel_df.withColumns(
            {
                "_history": collect_list("residual").over(history_window),
                "_intact": is_history_valid,
            }
        )
        .select("*", expand_struct(history_stats).alias("past_median", "past_mad"))
        .withColumn("past_mad", when(col("_intact"), col("past_mad")))
        .withColumn("z", z_score)
        .drop("_history", "_intact")
    )


def compute_gap_tolerant_scores(
    panel_df: DataFrame, rules: IndexRules = IndexRules()
) -> DataFrame:
    """Score the panel, skipping each lane's missing months, and return the rows with a z-score."""
    scored_df = with_robust_z_score(panel_df.filter(col("residual").isNotNull()), rules)
    return scored_df.filter(col("z").isNotNull())


def backtest_alerts(
    scores_df: DataFrame, first_step: int = 40, quantile: float = 0.99
) -> DataFrame:
    """Flag the scores that would have triggered an alert, starting at month index ``first_step``.

    Each month's threshold is the given ``quantile`` of all lanes' absolute scores in prior months.
    """
    scores_df = materialize(
        scores_df.select("month_key", "step", "lane", "residual", "z")
    )
    backtest_steps = range(
        first_step, (scores_df.agg(F.max("step")).first()[0] or 0) + 1
    )
    abs_scores_df = scores_df.withColumn("size", F.abs("z"))
    stats_by_step = compute_expanding_quantile(
        abs_scores_df, "step", "size", quantile, backtest_steps
    )
    thresholds = month_map(
        {step: threshold for step, (threshold, _) in stats_by_step.items()}, "double"
    )
    counts = month_map(
        {step: count for step, (_, count) in stats_by_step.items()}, "bigint"
    )
    step = col("step")
    return abs_scores_df.filter(step >= first_step).select(
        *["month_key", "lane", "residual", "z"],
        thresholds[step].alias("threshold"),
        zeroifnull(counts[step]).alias("past_scores"),
        coalesce(col("size") > thresholds[step], lit(False)).alias("alert"),
    )
