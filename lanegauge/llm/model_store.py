"""Persist trained models as Parquet tables so they can be reused across corpora.

All I/O goes through Spark, so any file system it supports works. Models are small: the quality
weights have a fixed size, and lexicon size is bounded by the training configuration. Existing
models are never overwritten.
"""

from dataclasses import asdict

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from lanegauge.llm.quality_classifier import NUM_FEATURES, QualityModel
from lanegauge.llm.toxic_grammar import GrammarWeights
from lanegauge.llm.toxicity import ToxicityModel
from lanegauge.sources.paths import escape_glob


def save_quality_model(spark: SparkSession, model: QualityModel, path: str) -> None:
    """Write the hashed feature weights to a new directory."""
    _save_model(spark, path, "quality", weights=model.weights)


def load_quality_model(spark: SparkSession, path: str) -> QualityModel:
    """Load a model written by :func:`save_quality_model`.

    Raises:
        ValueError: If ``path`` does not hold a quality model, or the feature count does not match.
    """
    weights = np.array(_load_model(spark, path, "quality")["weights"], np.float32)
    if len(weights) != NUM_FEATURES:
        raise ValueError(
            f"{path} has {len(weights)} weights for {NUM_FEATURES} features"
        )
    return QualityModel(weights)


def save_toxicity_model(spark: SparkSession, model: ToxicityModel, path: str) -> None:
    """Write the lexicon and grammar weights to a new directory."""
    lexicon = [
        {"term": term, "weight": weight} for term, weight in model.lexicon.items()
    ]
    lexicon_type = pa.list_(pa.struct({"term": pa.string(), "weight": pa.float64()}))
    grammar = asdict(model.weights)
    _save_model(
        spark,
        path,
        "toxicity",
        lexicon=pa.scalar(lexicon, lexicon_type),
        grammar=grammar,
    )


def load_toxicity_model(spark: SparkSession, path: str) -> ToxicityModel:
    """Load a model written by :func:`save_toxicity_model`.

    Raises:
        ValueError: If ``path`` does not hold a toxicity model.
    """
    record = _load_model(spark, path, "toxicity")
    lexicon = {entry["term"]: entry["weight"] for entry in record["lexicon"]}
    return ToxicityModel(lexicon, GrammarWeights(**record["grammar"]))


def _save_model(
    spark: SparkSession, path: str, model_type: str, **fields: object
) -> None:
    columns = {name: [value] for name, value in {"kind": model_type, **fields}.items()}
    spark.createDataFrame(pa.table(columns)).write.parquet(path)


def _load_model(spark: SparkSession, path: str, model_type: str) -> dict:
    rows = spark.read.parquet(escape_glob(path)).limit(2).toArrow().to_pylist()
    if [row.get("kind") for row in rows] != [model_type]:
        raise ValueError(f"{path} holds no {model_type} model")
    return rows[0]
