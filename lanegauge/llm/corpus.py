"""Corpus table reader and column expressions shared by all text operators.

Each table is stored in the data directory as ``<name>.parquet``, either a file or a directory:

* ``documents``: doc_id, text, lang, source, n_chars.
* ``labels``: doc_id, quality and toxic, both 0 or 1, for a subset of the documents.
* ``benchmark``: item_id and text of the evaluation items that must not be trained on.
* ``conversations``: conv_id, turn, role, text.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    regexp_replace,
    split,
    trim,
)

from lanegauge.sources.paths import escape_glob
from lanegauge.sources.tables import table_path

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table with all of its columns."""
    return spark.read.parquet(escape_glob(table_path(data_dir, name)))


def sanitize_text(column: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD, as all operators expect."""
    return coalesce(make_valid_utf8(column), lit(""))


def split_on_whitespace(text: Column) -> Column:
    """Split text on ASCII whitespace, dropping empty strings."""
    return array_remove(split(text, WHITESPACE_PATTERN), "")


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of whitespace to a single space and trim the ends.

    The pattern skips single spaces, by far the most common separator, to avoid rewriting them.
    """
    return trim(regexp_replace(text, rf"{WHITESPACE_PATTERN}{{2,}}|[\x09-\x0D]", " "))


def quoted(name: str) -> Column:
    """Reference a column by its literal name, which may contain dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def anti_join_null_safe(
    df: DataFrame, key: Column, excluded_keys_df: DataFrame
) -> DataFrame:
    """Drop rows whose ``key`` is in the single-column ``excluded_keys_df``; nulls match nulls."""
    return df.join(excluded_keys_df, key.eqNullSafe(excluded_keys_df[0]), "left_anti")
