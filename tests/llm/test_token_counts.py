"""Tests that token counts match the reference tokenizer libraries."""

import os
from base64 import b64decode
from collections import Counter
from random import Random

import pytest
from tiktoken import Encoding
from tokenizers import Tokenizer

from lanegauge.llm.queries import TOKENIZER_FILE
from lanegauge.llm.token_counts import (
    _PRE_TOKEN_PATTERN,
    count_tokens,
    load_merge_table,
)
from tests.llm.corpora import EDGE_CASE_ROWS, documents, make_edge_case_documents_df


def expected_rows(rows, limit: int = 1024) -> Counter:
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    counts = [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for _, text in rows
    ]
    return Counter(
        (doc_id, len((text or "").encode()), count, count > limit)
        for (doc_id, text), count in zip(rows, counts, strict=True)
    )


def make_edge_case_texts() -> list[str]:
    rng = Random(0)
    fragments = [
        *[
            "a",
            "aaa",
            "the",
            "ing",
            "'s",
            "'LL",
            "'",
            "0",
            "123",
            "=",
            "==",
            ".",
            "é",
            "日本",
            "🚚",
        ],
        *[" ", " ", "  ", "\n", "\t", "\r", "\x1c", "\x85", " ", " ", "​"],
        *["<|endoftext|>", "<|endoftext", "՘", "꟎"],
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(3000)]
    return texts + [
        f"a{chr(code_point)}1 {chr(code_point)}'s" for code_point in range(0, 0xD800, 3)
    ]


def test_counts_match_reference_tokenizer_on_edge_case_texts(spark):
    rows = list(enumerate(make_edge_case_texts()))
    counts_df = count_tokens(
        documents(spark, rows), load_merge_table(TOKENIZER_FILE), limit=9
    )
    assert Counter(map(tuple, counts_df.collect())) == expected_rows(rows, limit=9)


@pytest.mark.parametrize(
    "file_name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_counts_from_rank_file_match_tiktoken(spark, file_name):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], file_name), "rb") as rank_file:
        ranks = {
            b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file)
        }
    encoding = Encoding(
        file_name, pat_str=_PRE_TOKEN_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    repeated_texts = [
        fragment * n_repeats
        for fragment in ["a", "ha", ".", "-", "0", " ", "ー"]
        for n_repeats in range(70)
    ]
    texts = make_edge_case_texts() + repeated_texts
    counts_df = count_tokens(
        documents(spark, enumerate(texts)), load_merge_table(file_name)
    )
    expected = [len(encoding.encode_ordinary(text)) for text in texts]
    assert [row.n_tokens for row in sorted(counts_df.collect())] == expected


def test_counts_match_reference_tokenizer_on_long_texts_without_spaces(spark):
    rng = Random(1)
    alphabets = [
        "abcdefghijklmnopqrstuvwxyz",
        "ACGT",
        "0123456789",
        "-=_*",
        "日本語のテキスト",
    ]
    rows = list(
        enumerate("".join(rng.choices(alphabet, k=200_000)) for alphabet in alphabets)
    )
    counts_df = count_tokens(documents(spark, rows), load_merge_table(TOKENIZER_FILE))
    assert Counter(map(tuple, counts_df.collect())) == expected_rows(rows)


def test_edge_case_rows_are_counted_independently(spark):
    docs_df = make_edge_case_documents_df(spark)
    merge_table = load_merge_table(TOKENIZER_FILE)
    assert Counter(
        map(tuple, count_tokens(docs_df, merge_table).collect())
    ) == expected_rows(EDGE_CASE_ROWS)
    assert (
        count_tokens(docs_df.filter("text IS NULL"), merge_table).first().n_tokens == 0
    )
    assert count_tokens(docs_df.limit(0), merge_table).isEmpty()


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(ValueError, match="not a plain byte-level"):
        load_merge_table("word_bpe_49k.json")
