"""Tests that the skew-handling utilities return exact results and distribute work across tasks."""

import re
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import broadcast, col, count, desc, md5, spark_partition_id

from lanegauge.cluster import CHECKPOINT_DIR_KEY, get_checkpoint_dir
from lanegauge.operators.audits import summarise_duplicates
from lanegauge.scale.components import connected_components
from lanegauge.scale.quantiles import compute_exact_quantiles
from lanegauge.scale.ranking import with_global_rank
from lanegauge.scale.skew import count_duplicates, join_lookup, split_hot_groups
from tests.builders import make_df, make_shipment
from tests.comparing import assert_same_rows


@pytest.mark.usefixtures("either_limits")
def test_quantiles_are_exact_across_distributions(spark):
    rng = np.random.default_rng(5)
    groups = {
        "smooth": rng.normal(size=400),
        "heavy tails": rng.standard_cauchy(301) ** 3,
        "ties": rng.integers(0, 3, 200).astype(float),
        "two clumps": np.repeat([0.0, 1.0], 50),
        "constant": np.full(40, 7.0),
        "small": np.array([3.0, 1.0]),
    }
    probabilities = {"least": 0.0, "median": 0.5, "p99": 0.99}
    keys = [key for key, values in groups.items() for _ in values]
    values = np.concatenate(list(groups.values())).tolist()
    df = spark.createDataFrame(
        pa.table({"key": keys + ["ties"], "value": values + [None]})
    )
    expected = [
        {
            "key": key,
            **{
                name: float(np.quantile(samples, p))
                for name, p in probabilities.items()
            },
        }
        for key, samples in groups.items()
    ]
    assert_same_rows(
        compute_exact_quantiles(df, ["key"], "value", probabilities), expected, 1e-12
    )


@pytest.mark.usefixtures("tight_limits")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    df = spark.range(300, numPartitions=6).selectExpr(
        "nullif(least(id % 9, 5), 0) AS key"
    )
    lookup = spark.range(2, 8).selectExpr("id AS key", "id * 10 AS value")
    assert_same_rows(join_lookup(df, lookup, ["key"], how), df.join(lookup, "key", how))


@pytest.mark.usefixtures("tight_limits")
def test_salted_join_distributes_hot_key_across_partitions(spark):
    df = spark.range(2400, numPartitions=24).selectExpr("least(id, 1) AS key")
    joined = join_lookup(df, spark.range(2).toDF("key"), ["key"])
    partition_sizes = Counter(
        row[0] for row in joined.select(spark_partition_id()).collect()
    )
    assert partition_sizes.total() == 2400
    assert max(partition_sizes.values()) <= 2400 / 3


@pytest.mark.usefixtures("tight_limits")
def test_split_hot_groups_separates_only_groups_over_limit(spark):
    df = spark.range(25).selectExpr("id < 12 AS fits")
    small_df, hot_df = split_hot_groups(df, ["fits"])
    assert [row.fits for row in small_df.collect()] == [True] * 12
    assert [row.fits for row in hot_df.collect()] == [False] * 13


@pytest.mark.usefixtures("tight_limits")
def test_global_rank_is_contiguous_across_partitions(spark):
    ranked = with_global_rank(spark.range(1000).repartition(7), [desc("id")], "rank")
    assert sorted(ranked.collect()) == [(i, 1000 - i) for i in range(1000)]


def test_connected_components_handles_chain_star_and_self_loop(spark):
    chain_nodes = np.random.default_rng(1).permutation(40).tolist()
    edges = [
        *zip(chain_nodes[1:], chain_nodes[:-1], strict=True),
        *[(199, node) for node in range(100, 199)],
    ]
    components = connected_components(
        spark.createDataFrame([*edges, (500, 500)], "a long, b long")
    )
    expected = dict.fromkeys(range(1, 40), 0) | dict.fromkeys(range(101, 200), 100)
    assert dict(components.collect()) == expected


def test_cluster_requires_configured_checkpoint_dir():
    def make_cluster_session(conf: dict) -> SimpleNamespace:
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        context.setCheckpointDir = checkpoint_dirs.append
        return SimpleNamespace(conf=conf, sparkContext=context)

    checkpoint_dirs = []
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_checkpoint_dir(make_cluster_session({}))
    assert (
        get_checkpoint_dir(make_cluster_session({CHECKPOINT_DIR_KEY: "hdfs:///work/"}))
        == "hdfs:///work"
    )
    assert checkpoint_dirs == ["hdfs:///work/"]


def test_count_duplicates_is_exact_with_bounded_partition_size(spark):
    # Spark's hash skips nulls, so the second distinct row collides with the hot row.
    colliding_rows = [("a", None, 1.0)] * 3000 + [
        (None, "a", 1.0),
        ("b", None, 1.0),
        (None, "b", 1.0),
    ]
    edge_case_rows = [
        (None, None, value) for value in (None, 0.0, -0.0, float("nan"))
    ] * 2
    unique_rows = [("c", "d", float(i)) for i in range(3000)]
    df = spark.createDataFrame(
        colliding_rows + edge_case_rows + unique_rows, "a string, b string, x double"
    )
    counts = count_duplicates(df, rows_per_task=200)
    expected = df.groupBy(df.columns).agg(count("*").alias("copies"))
    assert sorted(map(repr, counts.collect())) == sorted(map(repr, expected.collect()))
    partition_sizes = Counter(
        row[0] for row in counts.select(spark_partition_id()).collect()
    )
    assert max(partition_sizes.values()) <= 200


def test_large_audit_skips_partial_aggregation_before_shuffle(spark, capsys):
    trips = spark.range(300_000).selectExpr("id % 299999 + 1 AS trips")
    shipments = trips.crossJoin(
        broadcast(make_df(spark, "shipments", [make_shipment()]).drop("trips"))
    )
    audit = summarise_duplicates(shipments)
    audit.explain()
    assert (
        "Aggregate"
        not in capsys.readouterr().out.rpartition("Exchange hashpartitioning")[2]
    )
    assert audit.first()[1:6] == (300_000, 299_999, 1, 2, 1)


@pytest.mark.parametrize("hot_copies", [0, 3000])
def test_omitting_most_common_labels_preserves_duplicate_groups(spark, hot_copies):
    # Synthetic labels. The most common one is blank for code 2, null for 3 and too long for 4.
    labels = ["SAL", "", None, "x" * 3000, "sal", "SAL "]
    pairs = [(code, label) for code in (1, 2, 3, 4, 5, None) for label in labels]
    pairs += [
        *zip((1, 2, 3, 4), labels[:4], strict=True),
        (6, None),
        (7, "x" * 3000),
    ] * 3
    rows = [(*pair, number) for pair in pairs for number in (0, 1, 1, None)]
    rows += [(1, "SAL", 2)] * hot_copies
    df = spark.createDataFrame(rows, "code bigint, text string, number bigint")
    counts = count_duplicates(df, rows_per_task=200, coded=[("code", "text")])
    expected = df.groupBy(df.columns).agg(count("*").alias("copies"))
    assert_same_rows(counts, expected.drop("text"))


def test_count_duplicates_is_exact_when_codes_exceed_label_lookup_size(spark):
    codes = spark.range(36_000).selectExpr("id % 12000 AS code", "id % 7 = 0 AS blank")
    df = codes.selectExpr("code", "if(blank, '', concat('town ', code)) AS text")
    counts = count_duplicates(df, rows_per_task=10_000, coded=[("code", "text")])
    expected = df.groupBy(df.columns).count().drop("text")
    assert sorted(counts.collect()) == sorted(expected.collect())
    assert count_duplicates(df.limit(0), coded=[("code", "text")]).isEmpty()


def test_audit_shuffles_each_row_once_without_most_common_labels(spark, capsys):
    row_count, code = 300_000, col("id") % 500
    varying_cols = {"trips": col("id")}
    varying_cols |= dict.fromkeys(["origin_code", "dest_code", "commodity_code"], code)
    varying_cols |= dict.fromkeys(
        ["origin_name", "dest_name", "commodity"], md5(code.cast("string"))
    )
    constants_df = make_df(spark, "shipments", [make_shipment(vehicle_config="")]).drop(
        *varying_cols
    )
    audit = summarise_duplicates(
        spark.range(row_count)
        .withColumns(varying_cols)
        .crossJoin(broadcast(constants_df))
    )
    assert audit.collect()[0].distinct_rows == row_count
    audit.explain("formatted")
    (shuffle_mib,) = re.findall(
        r"ShuffleQueryStage.*=([\d.]+) MiB", capsys.readouterr().out
    )
    # Without string data, 17 fields and their null flags take 144 bytes. Each label would add 32.
    assert float(shuffle_mib) * 2**20 / row_count < 150
