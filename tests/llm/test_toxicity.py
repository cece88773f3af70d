"""Tests for the attack grammar and toxicity lexicon training. All abusive text is synthetic."""

import numpy as np
import pytest

from lanegauge.llm import toxic_grammar as grammar
from lanegauge.llm.labels import build_training_examples
from lanegauge.llm.queries import toxicity_scores
from lanegauge.llm.toxicity import SEED_LEXICON, ToxicityModel, train_toxicity_model
from tests.llm.corpora import documents, make_edge_case_documents_df, generate_text

TOXIC_TEXTS = [
    "You are an idiot.",
    "What a total MORON!",
    "I'll kill you",
    "Te voy a matar",
    "It is not late, but you’re a jerk",
    "She said hello. You idiot!",
    "idiot,moron",
    'It is a 5" nail, you idiot',
    'It reads "Stop. Go back", you idiot',
]
NON_TOXIC_TEXTS = [
    "You are not an idiot.",
    "You aren't a moron",
    "He called you an idiot",
    "The sign read “you idiot” in red",
    "The sign read “Keep out. You idiot! Go home” in red",
    "I will never hurt you",
    "This will kill the process",
    "It was a stupid mistake",
    "Thank you. Idiot is a novel",
    "",
]


def score_texts(spark, model: ToxicityModel, texts: list[str]) -> dict[str, float]:
    scored_df = documents(spark, enumerate(texts)).select(
        "text", model.assess()["score"]
    )
    return dict(scored_df.collect())


def test_classification_depends_on_context(spark):
    scores = score_texts(spark, ToxicityModel(), TOXIC_TEXTS + NON_TOXIC_TEXTS)
    assert [
        text for text in TOXIC_TEXTS + NON_TOXIC_TEXTS if scores[text] >= 0.5
    ] == TOXIC_TEXTS


def test_grammar_weights_combine_multiplicatively():
    clause = [
        grammar.REPORT,
        grammar.TARGET,
        grammar.NEGATION,
        grammar.INTENSIFIER,
        grammar.INSULT,
    ]
    weights = grammar.GrammarWeights(intensified=2, targeted=3, negated=5, reported=7)
    assert list(grammar.build_attack_grammar(weights).attacks(clause)) == [
        (4, 2 * 3 * 5 * 7)
    ]


def test_training_learns_insult_stems_and_ignores_incidental_words(spark):
    texts = {n: generate_text(n, 30) for n in range(300)}
    texts |= {n: f"{texts[n]} zwakk{n} bla zwakk{n}a" for n in range(60)}
    texts |= {n: f"{texts[n]} bystander" for n in range(5)}
    labels_df = spark.createDataFrame(
        [(n, int(n < 60)) for n in texts], "doc_id long, toxic int"
    )
    model = train_toxicity_model(
        build_training_examples(documents(spark, texts), labels_df, "toxic")
    )
    scores = score_texts(
        spark, model, ["ein Zwakkling", "not a zwakkling", "a bystander", "zwakt"]
    )
    assert [score >= 0.5 for score in scores.values()] == [True, False, False, False]


def test_per_class_recall_on_held_out_sample(spark, sample_dir):
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet")
    rows = (
        toxicity_scores(spark, sample_dir)
        .join(labels_df, "doc_id")
        .filter("held_out")
        .collect()
    )
    for label, min_recall in [(0, 0.97), (1, 0.8)]:
        assert (
            np.mean([row.predicted == label for row in rows if row.toxic == label])
            >= min_recall
        )


def test_handles_edge_case_rows(spark):
    docs_df = make_edge_case_documents_df(spark)
    labels_df = spark.createDataFrame(
        [(n, n % 2) for n in range(10)], "doc_id long, toxic int"
    )
    examples_df = build_training_examples(docs_df, labels_df, "toxic")
    assert train_toxicity_model(examples_df.limit(0)).lexicon == pytest.approx(
        SEED_LEXICON
    )
    model = train_toxicity_model(examples_df)
    assert docs_df.select(model.assess()).distinct().collect() == [((0.0, 0),)]
    assert docs_df.filter("text IS NULL").select(model.assess()).first() == ((0.0, 0),)
    assert docs_df.limit(0).select(model.assess()).isEmpty()
    (score,) = score_texts(
        spark, model, [generate_text(1, 100_000) + " you idiot"]
    ).values()
    assert score > 0.5
