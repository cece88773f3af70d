"""Tests for repeated passage removal against a brute-force check of every window."""

from collections import Counter
from random import Random

import pytest

from lanegauge.llm.corpus import normalize_whitespace
from lanegauge.llm.repeated_passages import PassageRules, remove_repeated_passages
from tests.llm import plain
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    documents,
    make_edge_case_documents_df,
    generate_text,
)


def assert_matches_brute_force(
    spark, texts: dict[int, str], rules: PassageRules
) -> None:
    shuffled_rows = Random(0).sample(list(texts.items()), len(texts))
    deduped_df = remove_repeated_passages(documents(spark, shuffled_rows), rules)
    rows = collect_by_doc_id(
        deduped_df.withColumn("text", normalize_whitespace(deduped_df["text"]))
    )
    for doc_id, expected_words in plain.unrepeated_words(
        texts, rules.window_words
    ).items():
        row = rows[doc_id]
        assert (row.text, row.n_words - row.n_removed) == (
            " ".join(expected_words),
            len(expected_words),
        )
        assert row.n_removed == sum(end - start for start, end in row.removed)


def test_detects_full_windows_at_all_offset_pairs_and_ignores_shorter_matches(spark):
    texts = []
    for case in range(31 * 31 + 100):
        passage = generate_text(case, 50 if case < 31 * 31 else 49)
        for offset in divmod(case, 31):
            texts.append(f"{generate_text(10_000 + len(texts), offset)} {passage}")
    assert_matches_brute_force(spark, dict(enumerate(texts)), PassageRules())


def test_overlapping_and_periodic_matches(spark):
    rng = Random(1)
    texts = {n: " ".join(rng.choices("ab", k=rng.randint(0, 60))) for n in range(200)}
    texts |= {200 + n: "a " * (8 + n) for n in range(20)}
    assert_matches_brute_force(
        spark, texts, PassageRules(12, period=7, cover=(0, 1, 3))
    )


def test_preserves_whitespace_around_removed_passage(spark):
    passage = generate_text(1, 55)
    texts = {1: f"{passage} {passage}", 2: f"Título\n\n{passage}  fin\tdel texto\n"}
    rows = collect_by_doc_id(remove_repeated_passages(documents(spark, texts)))
    assert rows[1].text == texts[1]
    assert (rows[2].text, rows[2].removed) == ("Título\n\nfin\tdel texto\n", [(1, 56)])


def test_edge_case_rows_are_preserved(spark):
    docs_df = make_edge_case_documents_df(spark)
    rows = remove_repeated_passages(docs_df.union(docs_df)).drop("removed").collect()
    expected = [
        (doc_id, len(plain.words(text)), 0, text or "")
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert Counter(map(tuple, rows)) == Counter(expected * 2)
    assert remove_repeated_passages(docs_df.limit(0)).isEmpty()


def test_rejects_invalid_difference_cover():
    with pytest.raises(ValueError, match="no difference cover"):
        PassageRules(cover=(0, 1, 3, 8, 12, 17))
