"""Stratified sampling of a corpus to meet target token shares by source, language and topic.

Token counts are aggregated into *cells*, one per combination of levels. Iterative proportional
fitting (raking) then fits a weight per cell: it scales each level's cells to that level's target,
one dimension at a time, until all targets are met. Sampling is without replacement, so a cell's
probability is its weight capped at one. A hash of each document determines whether it is sampled;
texts are only shuffled if there are too many cells to broadcast.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    count,
    create_map,
    first,
    greatest,
    inline,
    least,
    lit,
    shiftrightunsigned,
    struct,
    to_json,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from lanegauge.cluster import (
    Materializer,
    get_max_group_rows,
    materialize,
    scratch_tables,
)
from lanegauge.llm import ragged
from lanegauge.llm.batches import map_text
from lanegauge.llm.corpus import quoted
from lanegauge.llm.words import hash_strings, split_words
from lanegauge.scale.skew import aggregate_for_skew_join, join_lookup

ADDED_COLUMNS = ("mix_cell", "mix_tokens", "mix_probability")

_MIN_KEYWORD_LENGTH = 5
# Prevents floating-point overflow in the weights of cells that are sampled in full or not at all.
_MAX_WEIGHT = 1e100


@dataclass(frozen=True)
class MixRules:
    """Configuration for the size and composition of the mixture."""

    #: Fraction of the corpus's tokens to sample.
    budget_share: float = 0.5
    #: Relative weight of each level, keyed by dimension. Unlisted levels are excluded.
    targets: Mapping[str, Mapping[str, float]] = field(default_factory=dict)
    #: Exponent on level token counts if no targets are set: 1 preserves shares, 0 equalises them.
    smoothing: float = 0.5
    tolerance: float = 1e-4
    max_sweeps: int = 100
    seed: int = 0


def mix_corpus(
    docs: DataFrame, rules: MixRules = MixRules(), topics: int = 8
) -> DataFrame:
    """Run :func:`sample_mixture` stratified by ``source``, ``lang`` and ``topic``.

    Topics and token counts (in words) come from :func:`text_profile`.
    """
    return sample_mixture(docs, *_default_dimensions_and_tokens(topics), rules)


def mixture_plan(
    docs: DataFrame, rules: MixRules = MixRules(), topics: int = 8
) -> DataFrame:
    """Preview what :func:`mix_corpus` would sample, to identify targets it cannot meet.

    Returns:
        For each ``dimension`` and ``level``, its available ``tokens``, its ``target`` and the
        tokens ``expected`` in the sample. Edge cases are handled as in :func:`sample_mixture`.
    """
    dimensions, tokens = _default_dimensions_and_tokens(topics)
    cells = calibrate_sampling_probabilities(
        docs.select(_cell_and_tokens(dimensions, tokens)), list(dimensions), rules
    )
    levels = arrays_zip(lit(list(dimensions)), "cell", "targets")
    exploded = cells.select("*", inline(levels).alias("dimension", "level", "target"))
    return exploded.groupBy("dimension", "level").agg(
        F.sum("tokens").alias("tokens"),
        F.max("target").alias("target"),
        F.sum(col("tokens") * col("probability")).alias("expected"),
    )


def sample_mixture(
    docs: DataFrame,
    dimensions: Mapping[str, Column],
    tokens: Column,
    rules: MixRules = MixRules(),
) -> DataFrame:
    """Sample rows of ``docs``, appending their levels, tokens and probability as ``ADDED_COLUMNS``.

    A level with fewer tokens than its target is sampled in full, and the shortfall is redistributed
    proportionally across the other levels of its dimension. Null is treated as a separate level,
    and null or negative token counts as zero. A row with no tokens is sampled at its cell's rate.
    Sampling depends only on ``doc_id``, the full ``text`` and the seed, so duplicate rows are kept
    or dropped together and task retries are deterministic. Input columns whose names collide with
    the added ones are replaced; all others are preserved. Empty input returns an empty DataFrame.
    """
    input_columns = [name for name in docs.columns if name.lower() not in ADDED_COLUMNS]
    row_struct = struct(*map(quoted, input_columns)).alias("row")
    rows = docs.select(row_struct, *_cell_and_tokens(dimensions, tokens))
    cells = calibrate_sampling_probabilities(rows, list(dimensions), rules).select(
        "cell", "probability"
    )
    uniform_hash = (
        shiftrightunsigned(xxhash64(lit(rules.seed), "row.doc_id", "row.text"), 11)
        / 2**53
    )
    sampled = join_lookup(rows, cells, ["cell"]).filter(
        uniform_hash < col("probability")
    )
    return sampled.select("row.*", "cell", "tokens", "probability").toDF(
        *input_columns, *ADDED_COLUMNS
    )


def calibrate_sampling_probabilities(
    rows: DataFrame, dimensions: list[str], rules: MixRules = MixRules()
) -> DataFrame:
    """Sum ``tokens`` per ``cell`` (an array of levels) and compute its sampling ``probability``.

    ``targets`` holds the target token count of each of the cell's levels. Raking runs in memory if
    the cells fit in one task. Otherwise, e.g. when every host is a source, it runs as joins.
    """
    if unknown := set(rules.targets) - set(dimensions):
        raise ValueError(f"Targets for unknown dimensions: {sorted(unknown)}")
    spark = rows.sparkSession
    with scratch_tables(spark) as store:
        cells = store(rows.groupBy("cell").agg(F.sum("tokens").alias("tokens")))
        num_cells, total_tokens = cells.agg(count("*"), F.sum("tokens")).first()
        cells = cells.withColumn("supply", _available_tokens(dimensions, rules))
        for axis, name in enumerate(dimensions):
            cells = _add_target_tokens(
                cells, axis, rules.targets.get(name), total_tokens or 0, rules
            )
        targets = array(*[f"target_{axis}" for axis in range(len(dimensions))])
        cells = cells.withColumns(
            {"weight": lit(float(rules.budget_share)), "targets": targets}
        )
        if num_cells <= get_max_group_rows(spark):
            raked = _rake_in_memory(cells, len(dimensions), rules)
        else:
            raked = _rake_by_joins(store(cells), len(dimensions), rules, store)
        probability = _sampling_probability().alias("probability")
        return materialize(raked.select("cell", "tokens", probability, "targets"))


def text_profile(text: Column | str, topics: int) -> Column:
    """Return a struct of a text's ``n_words`` and ``topic``, for corpora without topic labels.

    The vocabulary is hashed into ``topics`` buckets. Each sufficiently long word adds its squared
    count to its bucket's score, so texts dominated by the same keywords share a topic. Ties go to
    the lowest topic id. Pass a real classifier's output to :func:`sample_mixture` if available.
    """

    def profile_batch(texts: pa.Array) -> pa.Array:
        words = split_words(texts)
        keywords = pc.utf8_lower(pc.utf8_trim(words.vocabulary, ".,;:!?\"'()"))
        is_keyword = (pc.utf8_length(keywords).to_numpy() >= _MIN_KEYWORD_LENGTH)[
            words.ids
        ]
        hashes = (hash_strings(keywords) >> 32).view(np.int64)
        keys = np.sort((words.owners << 32 | hashes[words.ids])[is_keyword])
        run_starts = np.flatnonzero(ragged.is_run_start(keys))
        buckets = (keys[run_starts] >> 32) * topics + (
            keys[run_starts] & 0xFFFFFFFF
        ) % topics
        scores = np.bincount(
            buckets, np.diff(run_starts, append=len(keys)) ** 2, len(texts) * topics
        )
        topic = scores.reshape(-1, topics).argmax(axis=1)
        return pa.StructArray.from_arrays([words.counts, topic], ["n_words", "topic"])

    return map_text(text, profile_batch, "struct<n_words: long, topic: long>")


def _default_dimensions_and_tokens(topics: int) -> tuple[dict[str, Column], Column]:
    profile = text_profile("text", topics)
    dimensions = {
        "source": col("source"),
        "lang": col("lang"),
        "topic": profile["topic"],
    }
    return dimensions, profile["n_words"]


def _cell_and_tokens(dimensions: Mapping[str, Column], tokens: Column) -> list[Column]:
    return [
        array(*[level.cast("string") for level in dimensions.values()]).alias("cell"),
        greatest(tokens.cast("long"), lit(0)).alias("tokens"),
    ]


def _sampling_probability() -> Column:
    return least("weight", lit(1.0))


def _target_weight(level: Column, level_weights: Mapping[str, float]) -> Column:
    pairs = [
        lit(item)
        for name in level_weights
        for item in (str(name), float(level_weights[name]))
    ]
    return coalesce(try_element_at(create_map(*pairs), level), lit(0.0))


def _available_tokens(dimensions: list[str], rules: MixRules) -> Column:
    """Return a cell's token count, or zero if an explicit target excludes one of its levels."""
    available = col("tokens")
    for name, level_weights in rules.targets.items():
        level = col("cell")[dimensions.index(name)]
        available = when(_target_weight(level, level_weights) > 0, available).otherwise(
            0
        )
    return available


def _add_target_tokens(
    cells: DataFrame,
    axis: int,
    level_weights: Mapping[str, float] | None,
    total_tokens: int,
    rules: MixRules,
) -> DataFrame:
    """Add a non-null join key and a target token count for each cell's level in one dimension."""
    key, level = f"level_{axis}", col("cell")[axis]
    cells = cells.withColumn(key, to_json(array(level)))
    weight = F.pow(F.sum("tokens"), rules.smoothing)
    if level_weights is not None:
        weight = _target_weight(first(level), level_weights)
    weight = when(F.sum("supply") > 0, weight).otherwise(0.0).alias("pull")
    levels = materialize(
        cells.groupBy(key).agg(weight, F.sum("supply").alias("supply"))
    )
    scale = _solve_water_filling_scale(
        levels.filter(col("pull") > 0), rules.budget_share * total_tokens
    )
    return cells.join(
        levels.select(key, (col("pull") * scale).alias(f"target_{axis}")), key
    )


def _solve_water_filling_scale(levels: DataFrame, budget: float) -> float:
    """Find the tokens per unit weight (``pull``) that fill the budget, capped at each ``supply``.

    This gives every dimension the same total, which raking needs in order to converge. Each
    iteration redistributes the shortfall of the saturated levels across the others.
    """
    scale = 0.0
    saturation_scale = col("supply") / col("pull")
    while True:
        is_saturated = saturation_scale <= scale
        saturated_tokens, active_weight, next_saturation = levels.agg(
            F.sum(when(is_saturated, col("supply")).otherwise(0)),
            F.sum(when(~is_saturated, col("pull"))),
            F.min(when(~is_saturated, saturation_scale)),
        ).first()
        if (
            not active_weight
            or (scale := max(scale, (budget - saturated_tokens) / active_weight))
            <= next_saturation
        ):
            return scale


def _rake_in_memory(cells: DataFrame, num_axes: int, rules: MixRules) -> DataFrame:
    table = cells.toArrow().sort_by(
        [(f"level_{axis}", "ascending") for axis in range(num_axes)]
    )
    tokens = table["tokens"].to_numpy()
    weights = table["weight"].to_numpy()
    margins = [
        (
            pc.rank(table[f"level_{axis}"], tiebreaker="dense"),
            table[f"target_{axis}"].to_numpy(),
        )
        for axis in range(num_axes)
    ]
    for _ in range(rules.max_sweeps):
        previous = np.minimum(weights, 1)
        for ranks, targets in margins:
            levels = np.asarray(ranks, np.intp)
            expected = np.bincount(levels, tokens * np.minimum(weights, 1))[levels]
            factors = np.divide(
                targets, expected, out=np.ones(len(expected)), where=expected > 0
            )
            weights = np.minimum(weights * factors, _MAX_WEIGHT)
        if np.all(
            np.abs(np.minimum(weights, 1) - previous) <= rules.tolerance * previous
        ):
            break
    raked = table.select(["cell", "tokens", "targets"]).append_column(
        "weight", pa.array(weights)
    )
    return cells.sparkSession.createDataFrame(raked)


def _rake_by_joins(
    cells: DataFrame, num_axes: int, rules: MixRules, store: Materializer
) -> DataFrame:
    expected_tokens = F.sum(col("tokens") * _sampling_probability()).alias("drawn")
    for _ in range(rules.max_sweeps):
        cells = cells.withColumn("before", _sampling_probability())
        for axis in range(num_axes):
            key = f"level_{axis}"
            level_totals = aggregate_for_skew_join(cells, key, expected_tokens)
            factor = coalesce(try_divide(f"target_{axis}", "drawn"), lit(1.0))
            weight = least(col("weight") * factor, lit(_MAX_WEIGHT))
            cells = store(
                cells.join(level_totals, key).withColumn("weight", weight).drop("drawn")
            )
        not_converged = F.abs(
            _sampling_probability() - col("before")
        ) > rules.tolerance * col("before")
        if cells.filter(not_converged).isEmpty():
            break
    return cells
