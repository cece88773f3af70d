"""Small synthetic corpora for tests."""

from collections.abc import Iterable, Mapping
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that the operators also use, for testing name collisions.
CONFLICTING_COLUMNS = (
    "row kept score predicted held_out n_words n_tokens hash hashes host row_hash component_id "
    "group payload cell tokens probability mix_cell findings contaminated label place id"
).split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate random words, twelve per line. Texts from different seeds share no phrases."""
    rng = Random(seed)
    words = [
        "".join(rng.choices("gilmnoprstuñé", k=rng.randint(3, 7)))
        for _ in range(num_words)
    ]
    return "\n".join(" ".join(words[i : i + 12]) for i in range(0, num_words, 12))


def replace_words(text: str, positions: Iterable[int], prefix: str = "x") -> str:
    """Replace the word at each of ``positions`` with ``prefix`` followed by its position."""
    words = text.split()
    for position in positions:
        words[position] = f"{prefix}{position}"
    return " ".join(words)


def documents(
    spark: SparkSession,
    rows: Mapping[int, str | None] | Iterable[tuple],
    **columns: list,
) -> DataFrame:
    """Build a ``documents`` DataFrame from IDs and texts, coalesced to three partitions."""
    rows = list(rows.items() if isinstance(rows, Mapping) else rows)
    table = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array([text for _, text in rows], pa.string()),
        "lang": pa.array(columns.get("lang", ["xx"] * len(rows)), pa.string()),
        "source": pa.array(columns.get("source", ["web"] * len(rows)), pa.string()),
        "n_chars": pa.array(
            [text and len(text) or None for _, text in rows], pa.int64()
        ),
    }
    return spark.createDataFrame(pa.table(table)).coalesce(3)


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c "),
    (4, "uno"),
    (5, "ÉTÉ été \x1c 🚚🚚 é \x00 <|endoftext|>"),
    (6, generate_text(6, 60_000)),
    (7, "z" * 50_000),
    (8, generate_text(8, 80)),
    (8, generate_text(8, 80)),
    (9, generate_text(9, 80)),
    (9, generate_text(10, 80)),
    (None, generate_text(11, 80)),
    (None, None),
    (-(2**63), generate_text(12, 80)),
]


def make_edge_case_documents_df(spark: SparkSession) -> DataFrame:
    """Load ``EDGE_CASE_ROWS`` with null sources and languages, plus conflicting column names."""
    values_with_nulls = [None, "a"] * (len(EDGE_CASE_ROWS) // 2)
    docs_df = documents(
        spark, EDGE_CASE_ROWS, source=values_with_nulls, lang=values_with_nulls[::-1]
    )
    return docs_df.withColumns(
        {name: lit("extra") for name in [*CONFLICTING_COLUMNS, "a.b c"]}
    )


def collect_by_doc_id(df: DataFrame) -> dict:
    return {row.doc_id: row for row in df.collect()}
