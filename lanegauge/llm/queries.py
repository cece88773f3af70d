"""Queries that run each operator with production settings on the corpus in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, sha2

from lanegauge.llm.corpus import read_corpus_table, normalize_whitespace
from lanegauge.llm.decontamination import flag_contamination
from lanegauge.llm.labels import held_out, build_training_examples
from lanegauge.llm.mixing import mix_corpus
from lanegauge.llm.near_duplicates import near_duplicate_classes
from lanegauge.llm.quality_classifier import train_quality_model
from lanegauge.llm.quality_rules import judge_documents
from lanegauge.llm.repeated_passages import remove_repeated_passages
from lanegauge.llm.token_counts import count_tokens, load_merge_table
from lanegauge.llm.toxicity import train_toxicity_model

TOKENIZER_FILE = "byte_bpe_50k.json"
QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality with a model fitted to the labelled training split."""
    docs = read_corpus_table(spark, data_dir, "documents")
    labels = read_corpus_table(spark, data_dir, "labels")
    model = train_quality_model(build_training_examples(docs, labels, "quality"))
    return _build_predictions(docs, model.score(), QUALITY_THRESHOLD)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether the document is kept."""
    return near_duplicate_classes(read_corpus_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words removed as repeats of earlier documents, and hash the remaining text."""
    deduplicated = remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents")
    )
    digest = sha2(normalize_whitespace(col("text")), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds a 1024-token context."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return count_tokens(docs, load_merge_table(TOKENIZER_FILE))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and whether it and its source pass the quality rules."""
    return judge_documents(read_corpus_table(spark, data_dir, "documents")).drop(
        "row_hash"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or with different parameters."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return flag_contamination(docs, read_corpus_table(spark, data_dir, "benchmark"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample documents to get a more balanced mixture of sources, languages and topics."""
    return mix_corpus(read_corpus_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity with a lexicon learnt from the labelled training split."""
    docs = read_corpus_table(spark, data_dir, "documents")
    labels = read_corpus_table(spark, data_dir, "labels")
    model = train_toxicity_model(build_training_examples(docs, labels, "toxic"))
    return _build_predictions(docs, model.assess()["score"], TOXICITY_THRESHOLD)


def _build_predictions(docs: DataFrame, score: Column, threshold: float) -> DataFrame:
    scored = docs.select("doc_id", held_out().alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))
