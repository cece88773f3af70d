"""Connected components by alternating large-star and small-star steps.

The method is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Even a
long chain converges in a polylogarithmic number of steps, and no step adds edges. Each node's
minimum neighbour is computed with partial aggregation, and adaptive query execution (AQE) splits
the skewed join partition at the hub of a large star.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from lanegauge.cluster import materialize, scratch_tables
from lanegauge.scale.skew import aggregate_for_skew_join


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to its ``component`` ID.

    The ID is the component's minimum node. These root nodes have no output row of their own.
    """
    links_df = edges_df.select(
        greatest(*edges_df.columns).alias("node"),
        least(*edges_df.columns).alias("parent"),
    )
    with scratch_tables(edges_df.sparkSession) as checkpoint:
        links_df = checkpoint(_normalise_edges(links_df))
        while not _is_star_forest(links_df):
            links_df = checkpoint(_normalise_edges(_large_star(_small_star(links_df))))
        return materialize(links_df.withColumnRenamed("parent", "component"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of that node and its neighbours."""
    joined_df = edges_df.join(
        _min_parent_per_node(edges_df).toDF("parent", "least"), "parent", "left"
    )
    return joined_df.select("node", coalesce("least", "parent").alias("parent"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_parent_df = _min_parent_per_node(edges_df)
    child = when(col("parent") == col("least"), col("node")).otherwise(col("parent"))
    return edges_df.join(min_parent_df, "node").select(
        child.alias("node"), col("least").alias("parent")
    )


def _min_parent_per_node(edges_df: DataFrame) -> DataFrame:
    return aggregate_for_skew_join(edges_df, "node", F.min("parent").alias("least"))


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a parent has exactly one edge."""
    endpoints_df = edges_df.select(
        posexplode(array("parent", "node")).alias("is_child", "end")
    )
    degrees_df = endpoints_df.groupBy("end").agg(
        count("*").alias("links"), F.max("is_child").alias("child")
    )
    return degrees_df.filter((col("child") == 1) & (col("links") > 1)).isEmpty()


def _normalise_edges(edges_df: DataFrame) -> DataFrame:
    return edges_df.filter(col("node") != col("parent")).distinct()
