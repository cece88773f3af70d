"""Split labelled documents into training and held-out test sets."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, xxhash64

from lanegauge.llm.corpus import sanitize_text

MAX_EXAMPLES = 20_000

_NUM_FOLDS = 5


def held_out(id_col: str = "doc_id") -> Column:
    """Return whether a document is in the 20% held out from all training; false for a null id."""
    return (crc32(col(id_col).cast("string")) % _NUM_FOLDS).eqNullSafe(0)


def build_training_examples(
    docs: DataFrame,
    labels_df: DataFrame,
    label_col: str,
    max_examples: int = MAX_EXAMPLES,
) -> DataFrame:
    """Return the ``doc_id``, full ``text`` and binary ``label`` of documents that are not held out.

    At most ``max_examples`` documents are sampled, by a hash of the id. This limit makes it safe to
    broadcast the labels, so only the sampled texts are shuffled.

    Null ids and labels other than 0 and 1 are dropped. Rows are deduplicated by id, keeping the
    maximum label and the maximum text. A null text is treated as empty.
    """
    train_labels_df = labels_df.select(
        "doc_id", col(label_col).cast("int").alias("label")
    ).filter(col("doc_id").isNotNull() & ~held_out() & col("label").isin(0, 1))
    deduplicated_df = train_labels_df.groupBy("doc_id").agg(
        F.max("label").alias("label")
    )
    sample_df = deduplicated_df.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    examples_df = docs.select("doc_id", "text").join(broadcast(sample_df), "doc_id")
    return examples_df.groupBy("doc_id", "label").agg(
        F.max(sanitize_text()).alias("text")
    )
