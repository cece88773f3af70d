"""String matching and name normalization."""

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    lit,
    lower,
    pandas_udf,
    regexp_extract_all,
    substr,
    substring,
    transform,
    upper,
)

from lanegauge.cluster import register_pickle_by_value

register_pickle_by_value(__name__)


def contains_match(text: Column, pattern: str) -> Column:
    """Check whether the text contains a regex match, ignoring case but not accents."""
    return text.rlike(f"(?iud){pattern}")


def title_case(text: Column) -> Column:
    """Upper-case the first letter of each word and lower-case the rest.

    Unlike ``initcap``, this starts a word after any non-letter: D'ORMEZ becomes D'Ormez.
    """

    def capitalize(word: Column) -> Column:
        return concat(upper(substring(word, 1, 1)), lower(substr(word, lit(2))))

    tokens = regexp_extract_all(text, lit(r"\p{L}+|\P{L}+"), 0)
    return array_join(transform(tokens, capitalize), "")


def normalize_name(name: Column) -> Column:
    """Strip accents, convert to upper case, and trim and collapse spaces."""
    return pandas_udf(_normalize_names, "string")(name)


def _normalize_names(names: pd.Series) -> pd.Series:
    # Implemented in Python because Spark has no built-in Unicode normalization.
    def normalize(name: str) -> str:
        decomposed = unicodedata.normalize("NFD", name)
        unaccented = "".join(
            char for char in decomposed if unicodedata.category(char)[0] != "M"
        )
        return re.sub(" +", " ", unaccented.upper()).strip(" ")

    return names.map(normalize, na_action="ignore")
