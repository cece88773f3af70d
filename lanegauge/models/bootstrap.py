"""Bootstrap confidence intervals for the monthly median change.

Resamples are never materialised. Sampling n values with replacement is equivalent to drawing n
uniform variates and looking up the values at those ranks, and the middle two order statistics
follow Beta distributions. Their ranks fall within a few multiples of sqrt(n) of the median, so only
that band of rows is sent to each month's task.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, isnotnull, sqrt

from lanegauge.cluster import register_pickle_by_value
from lanegauge.scale.ranking import with_global_rank

register_pickle_by_value(__name__)

# Half-width of the rank band in units of sqrt(n): eight standard deviations of the median rank.
_BAND = 4


def bootstrap_median_interval(
    changes: DataFrame, coverage: float = 0.90, draws: int = 20_000, seed: int = 0
) -> DataFrame:
    """Return each month's exact ``factor`` with ``low``/``high`` bounds, deterministic per seed."""
    valid_changes = changes.where(isnotnull("change")).select(
        "month_key", "change", "lane"
    )
    ranked = with_global_rank(valid_changes, valid_changes.columns, "rank")
    month_stats = ranked.groupBy("month_key").agg(
        count("*").alias("lanes"), F.min("rank").alias("first_rank")
    )
    lane_count = col("lanes")
    offset = col("rank") - col("first_rank")
    median_band = (
        ranked.join(broadcast(month_stats), "month_key")
        .where(F.abs(offset - (lane_count - 1) / 2) <= _BAND * sqrt(lane_count))
        .select("month_key", "lanes", "change", offset.alias("offset"))
    )

    def compute_interval(key: tuple, month_pdf: pd.DataFrame) -> pd.DataFrame:
        month_key, sample_size = key
        month_pdf = month_pdf.sort_values("offset")

        def median_at(ranks: np.ndarray) -> np.ndarray:
            values = month_pdf["change"].to_numpy()
            return values.take(ranks - month_pdf["offset"].iloc[0], mode="clip").mean(
                axis=0
            )

        medians = median_at(
            _sample_median_ranks(
                sample_size, draws, np.random.default_rng([seed, month_key])
            )
        )
        tail_probs = [(1 - coverage) / 2, (1 + coverage) / 2]
        factor = median_at(np.array([(sample_size - 1) // 2, sample_size // 2]))
        return pd.DataFrame(
            [[*key, factor, *np.quantile(medians, tail_probs, method="inverted_cdf")]]
        )

    return median_band.groupBy("month_key", "lanes").applyInPandas(
        compute_interval,
        "month_key bigint, lanes bigint, factor double, low double, high double",
    )


def _sample_median_ranks(
    sample_size: int, draws: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample the ranks, in the sorted original data, of each resample's lower and upper median."""
    median_rank = (sample_size + 1) // 2
    lower = rng.beta(median_rank, sample_size + 1 - median_rank, draws)
    upper = (
        lower
        if sample_size % 2
        else lower + (1 - lower) * rng.beta(1, sample_size - median_rank, draws)
    )
    return (np.array([lower, upper]) * sample_size).astype(np.int64)
