"""Round-trip tests for saving and loading models."""

import numpy as np
import pytest

from lanegauge.llm import model_store
from lanegauge.llm.quality_classifier import NUM_FEATURES, QualityModel
from lanegauge.llm.toxic_grammar import GrammarWeights
from lanegauge.llm.toxicity import ToxicityModel


def test_quality_model_weights_round_trip_exactly(spark, tmp_path):
    model_dir = str(tmp_path / "model")
    weights = np.random.default_rng(0).random(NUM_FEATURES, np.float32)
    model_store.save_quality_model(spark, QualityModel(weights), model_dir)
    assert np.array_equal(
        model_store.load_quality_model(spark, model_dir).weights, weights
    )


@pytest.mark.parametrize(
    "lexicon", [{"zwakk*": 1.25, "ñonf": 0.1}, {}], ids=["made up", "empty"]
)
def test_toxicity_model_lexicon_and_grammar_round_trip(spark, tmp_path, lexicon):
    model_dir = str(tmp_path / "model")
    model = ToxicityModel(lexicon, GrammarWeights(negated=0.3))
    model_store.save_toxicity_model(spark, model, model_dir)
    loaded = model_store.load_toxicity_model(spark, model_dir)
    assert (loaded.lexicon, loaded.grammar) == (lexicon, model.grammar)


def test_load_rejects_wrong_model_type_or_size(spark, tmp_path):
    model_dir = str(tmp_path / "model")
    model_store.save_quality_model(
        spark, QualityModel(np.ones(3, np.float32)), model_dir
    )
    with pytest.raises(ValueError, match="no toxicity model"):
        model_store.load_toxicity_model(spark, model_dir)
    with pytest.raises(ValueError, match="has 3 weights"):
        model_store.load_quality_model(spark, model_dir)
