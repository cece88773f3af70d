"""Build a training mixture from raw documents: filter, deduplicate, decontaminate, redact and mix.

Each stage consumes the full output of the previous one. All stages except the last preserve their
input columns, including extra ones, and every stage returns an empty DataFrame for empty input. See
the operators in :mod:`lanegauge.llm` for details on edge cases.

    python corpus_pipeline.py DATA_DIR OUT_DIR
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from lanegauge import build_session
from lanegauge.cluster import materialize_table, scratch_tables
from lanegauge.llm.corpus import read_corpus_table
from lanegauge.llm.decontamination import drop_contaminated
from lanegauge.llm.mixing import mix_corpus
from lanegauge.llm.near_duplicates import drop_near_duplicates
from lanegauge.llm.quality_rules import drop_low_quality
from lanegauge.llm.secret_scan import REDACTED, redact_secrets


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that fail a quality rule (including null and empty texts) or have a bad source.

    Each row is evaluated on its full text, even if it is a duplicate or has no id or source. A
    metric exactly at its threshold passes.
    """
    return drop_low_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each cluster of exact and near duplicates.

    Full texts are compared, and the similarity threshold is inclusive. Null and empty texts never
    count as duplicates, and rows without an id are kept. Rows that share an id are reduced to one.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain an item from the data directory's ``benchmark`` table.

    Each row is evaluated on its full text, even if it is a duplicate or has no id. Match thresholds
    are inclusive. Null and empty texts are kept.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and update ``n_chars``, without dropping any rows.

    Full texts are scanned, and overlapping secrets are replaced by a single placeholder. Rows
    without secrets, including null and empty texts, are unchanged, and duplicates are preserved.
    """
    n_chars = when(col("text").contains(REDACTED), length("text")).otherwise(
        col("n_chars")
    )
    return redact_secrets(docs).withColumn("n_chars", n_chars)


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half of the tokens, rebalancing across sources, languages and topics.

    A null source or language is a separate category. Null and empty texts have zero weight, long
    texts count in full, and duplicate rows are sampled together. Adds the three ``mix_`` columns,
    overwriting existing columns with the same names.
    """
    return mix_corpus(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("secret_scan", remove_secrets),
    ("source_mix", mix_to_targets),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table and return the materialized mixture.

    Each stage's output is written to shared storage as Parquet and read back, so losing an executor
    recomputes at most part of one stage. Only the final table is retained after the run.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    *intermediate_stages, (_, final_stage) = STAGES
    with scratch_tables(spark) as materializer:
        for _, stage in intermediate_stages:
            docs = materializer(stage(spark, docs, sf_dir))
        return materialize_table(final_stage(spark, docs, sf_dir))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("out_dir", help="a new folder for the mixture")
    options = parser.parse_args()
    run(build_session(), options.data_dir).write.parquet(options.out_dir)
