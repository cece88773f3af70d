"""Detect town name conflicts, resolve spelling variants and fill missing commodity labels."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from lanegauge.cluster import materialize
from lanegauge.functions.numbers import total
from lanegauge.functions.text import normalize_name
from lanegauge.operators.lanes import (
    aggregate_shipments,
    roll_up_lane_months,
    with_lane,
)
from lanegauge.scale.components import connected_components
from lanegauge.scale.ranking import most_frequent
from lanegauge.scale.skew import join_lookup


def count_town_mentions(shipments: DataFrame) -> DataFrame:
    """Count how often each ``town_code`` and non-null ``name`` is an origin or a destination."""
    endpoints = [
        struct(
            col(f"{prefix}_code").alias("town_code"),
            col(f"{prefix}_name").alias("name"),
        )
        for prefix in ("origin", "dest")
    ]
    mentions = shipments.select(inline(array(*endpoints))).filter(isnotnull("name"))
    return mentions.groupBy("town_code", "name").agg(count("*").alias("mentions"))


def find_name_conflicts(shipments: DataFrame, towns: DataFrame) -> DataFrame:
    """Find the code and name pairs that are not one-to-one, or whose code is not in ``towns``."""
    mention_counts = materialize(
        count_town_mentions(shipments).filter(isnotnull("town_code"))
    )
    code_stats = mention_counts.groupBy("town_code").agg(
        count("*").alias("names_for_code"),
        most_frequent("name", "mentions").alias("usual_name"),
    )
    known_codes = towns.select("town_code", lit(True).alias("listed"))
    code_stats = code_stats.join(known_codes, "town_code", "left").fillna(
        False, ["listed"]
    )
    name_stats = mention_counts.groupBy("name").agg(count("*").alias("codes_for_name"))

    enriched = join_lookup(
        join_lookup(mention_counts, code_stats, ["town_code"]), name_stats, ["name"]
    )
    return enriched.filter(
        "names_for_code > 1 OR codes_for_name > 1 OR NOT listed"
    ).select(
        "town_code",
        "name",
        "mentions",
        "names_for_code",
        "codes_for_name",
        "usual_name",
        "listed",
    )


def resolve_place_names(shipments: DataFrame) -> DataFrame:
    """Map every spelling to its place's canonical name, the most frequent spelling.

    Spellings are grouped transitively if they share a town code or a normalized name. Only
    normalized names seen with several codes add edges between codes, so the graph is far smaller
    than the list of names.
    """
    mention_counts = materialize(
        count_town_mentions(shipments).withColumn("form", normalize_name(col("name")))
    )
    min_code_by_form = mention_counts.groupBy("form").agg(
        F.min("town_code").alias("node")
    )
    with_nodes = join_lookup(mention_counts, min_code_by_form, ["form"])
    components = connected_components(with_nodes.select("town_code", "node").dropna())

    # A normalized name that never appears with a town code forms its own group.
    code_group_key = concat(lit("code "), coalesce("component", "node"))
    group_key = coalesce(code_group_key, concat(lit("form "), "form")).alias("group")
    name_counts = materialize(
        join_lookup(with_nodes, components, ["node"], "left")
        .groupBy(group_key, "name")
        .agg(F.sum("mentions").alias("mentions"))
    )
    places = name_counts.groupBy("group").agg(
        most_frequent("name", "mentions").alias("place"), count("*").alias("spellings")
    )
    return join_lookup(name_counts, places, ["group"]).select(
        "name", "place", "mentions", "spellings"
    )


def aggregate_resolved_lane_months(rows: DataFrame, places: DataFrame) -> DataFrame:
    """Aggregate lane-months by canonical place name, counting the ``spellings`` merged into each.

    Rows are pre-aggregated by their original spelling, so the lookup joins run on the aggregates
    instead of on every row.
    """
    lane_months = aggregate_shipments(rows, ["month_key", "origin_name", "dest_name"])
    for name_col in ("origin_name", "dest_name"):
        place_lookup = places.select(col("name").alias(name_col), "place")
        lane_months = (
            join_lookup(lane_months, place_lookup, [name_col])
            .drop(name_col)
            .withColumnRenamed("place", name_col)
        )
    return roll_up_lane_months(
        with_lane(lane_months), ["month_key", "lane"], [count("*").alias("spellings")]
    )


def build_commodity_label_lookup(shipments: DataFrame) -> DataFrame:
    """Return each commodity code's most frequent ``label`` and how many nulls it would fill."""
    label_counts = (
        shipments.filter(isnotnull("commodity_code"))
        .groupBy("commodity_code", "commodity")
        .agg(count("*").alias("rows"))
    )
    code_stats = label_counts.groupBy("commodity_code").agg(
        most_frequent("commodity", "rows").alias("label"),
        count("commodity").alias("labels"),
        F.sum("rows").alias("row_count"),
        total(when(isnull("commodity"), col("rows"))).alias("unlabelled_rows"),
    )
    filled_rows = when(isnotnull("label"), col("unlabelled_rows")).otherwise(0)
    return code_stats.withColumn("filled_rows", filled_rows)


def fill_commodity_labels(shipments: DataFrame, labels: DataFrame) -> DataFrame:
    """Fill null ``commodity`` values with their code's label. Existing labels are never changed.

    If the input is clustered by month, the output is too.
    """
    label_lookup = labels.filter(col("filled_rows") > 0).select(
        "commodity_code", "label"
    )
    is_unlabelled = isnull("commodity")
    joined = join_lookup(
        shipments,
        label_lookup,
        ["commodity_code"],
        "left",
        needed=is_unlabelled,
        regroup_by="month_key",
    )
    filled = joined.withColumn("commodity", coalesce("commodity", "label"))
    return filled.select(shipments.columns)
