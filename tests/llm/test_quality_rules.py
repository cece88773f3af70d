"""Tests for quality metrics against a brute-force reference, and for document and host filtering."""

from collections import Counter
from random import Random

import pytest

from lanegauge.llm.quality_rules import drop_low_quality, judge_documents, text_metrics
from tests.llm import plain
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    documents,
    make_edge_case_documents_df,
    generate_text,
)


def test_metrics_match_brute_force(spark):
    rng = Random(0)
    fragments = [
        "a",
        "b",
        "é#",
        "🚚",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\t",
        " ",
        "a b a b ",
        "<|>",
    ]
    texts = {
        n: "".join(rng.choices(fragments, k=rng.randint(0, 90))) for n in range(300)
    }
    for doc_id, row in collect_by_doc_id(
        judge_documents(documents(spark, texts))
    ).items():
        expected = plain.compute_quality_metrics(texts[doc_id])
        assert {name: row[name] for name in expected} == expected, repr(texts[doc_id])


def test_rules_reject_violations_and_accept_boundary_values(spark):
    repeated_phrase_template = "uno dos tres cuatro cinco {} uno dos tres cuatro cinco"
    texts = {
        1: generate_text(1, 10),
        2: generate_text(2, 9),
        3: repeated_phrase_template.format(generate_text(3, 40)),
        4: repeated_phrase_template.format(generate_text(4, 39)),
        5: generate_text(5, 19) + " a##",
        6: generate_text(6, 19) + " a###",
        7: generate_text(7, 12) + "\nfin" * 4,
        8: " ".join("abcdefghijkl"),
    }
    rows = collect_by_doc_id(judge_documents(documents(spark, texts)))
    assert [doc_id for doc_id in texts if rows[doc_id].kept] == [1, 3, 5]
    assert [doc_id for doc_id in texts if rows[doc_id].base_failed] == [2, 4]


@pytest.mark.usefixtures("either_limits")
def test_host_rejection_requires_sufficient_sample_size(spark):
    pass_fail_counts = {f"site{n}": (38 - n % 3, 2 + n % 3) for n in range(30)}
    pass_fail_counts |= {"farm": (6, 54), "unlucky": (1, 2), None: (1, 30)}
    pages = [
        (host, generate_text(n, 30) if n < n_passing else "junk")
        for host, (n_passing, n_failing) in pass_fail_counts.items()
        for n in range(n_passing + n_failing)
    ]
    hosts, texts = zip(*pages, strict=True)
    rows = judge_documents(documents(spark, enumerate(texts), source=hosts)).collect()
    expected = {
        host: n_passing
        for host, (n_passing, _) in pass_fail_counts.items()
        if host != "farm"
    }
    assert Counter(row.host for row in rows if row.kept) == expected
    rates = {row.host: row.host_failure_rate for row in rows}
    assert (
        rates["site0"] < rates["unlucky"] < 0.5 < rates["farm"] < 0.9
        and rates[None] is None
    )


def test_edge_case_rows_are_evaluated_independently(spark):
    docs_df = make_edge_case_documents_df(spark)
    actual = Counter(row[:2] for row in judge_documents(docs_df).collect())
    assert actual == Counter(
        (doc_id, len(plain.words(text))) for doc_id, text in EDGE_CASE_ROWS
    )
    filtered_df = drop_low_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    expected_rows = Counter(
        row for row in EDGE_CASE_ROWS if len(plain.words(row[1])) >= 10
    )
    assert Counter(row[:2] for row in filtered_df.collect()) == expected_rows
    assert judge_documents(docs_df.limit(0)).isEmpty()


def test_metrics_plan_splits_text_once_and_has_no_python_udfs(
    spark, sample_dir, capsys
):
    docs_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    docs_df.select(text_metrics(docs_df["text"]).alias("measures")).explain()
    plan = capsys.readouterr().out
    assert plan.count("array_remove(split(") == 1 and "Python" not in plan
