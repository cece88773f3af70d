"""Tests for benchmark contamination detection. All questions are synthetic."""

from collections import Counter
from random import Random

import pytest

from lanegauge.llm import alignments
from lanegauge.llm.alignments import LeakRules
from lanegauge.llm.decontamination import drop_contaminated, flag_contamination
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    documents,
    replace_words,
    make_edge_case_documents_df,
    generate_text,
)

QUESTION_TEMPLATE = (
    "{0} hauls {3} {4} of rice to the market for {1}. On the way back {2} stops to load {5} more "
    "sacks, and then sells {6} of them to {7} neighbour. How many sacks does {8} still have?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Marta", "Pedro", "Marta", 12, "kg", 30, 12, "her", "Marta"
)
PASSAGE = generate_text(1, 60)
BENCHMARK_ITEMS = [
    (1, ORIGINAL_QUESTION),
    (2, PASSAGE),
    (3, "name the longest river anywhere"),
    (4, "yes or no"),
]


def make_benchmark_df(spark, items=BENCHMARK_ITEMS):
    return spark.createDataFrame(items, "item_id long, text string")


@pytest.mark.parametrize(
    "filter_bytes", [8, 1 << 20], ids=["full filter", "roomy filter"]
)
def test_flags_copies_and_reparameterised_items_but_not_near_misses(
    spark, filter_bytes
):
    new_params = [
        "Li Wei",
        "Omar",
        "Li Wei",
        "7.5",
        "pounds",
        "forty two",
        "7.5",
        "his",
        "Li Wei",
    ]
    cases = [
        (ORIGINAL_QUESTION, 1, False),
        (ORIGINAL_QUESTION.upper().replace(" ", " —\n"), 1, False),
        (QUESTION_TEMPLATE.format(*new_params), 1, True),
        (
            QUESTION_TEMPLATE.format("Ana", "Omar", "Eva", 5, "kg", 6, 7, "her", "Luz"),
            None,
            None,
        ),
        (
            QUESTION_TEMPLATE.format("Ana", "Ana", "Ana", 5, "kg", 5, 5, "her", "Ana"),
            None,
            None,
        ),
        (replace_words(PASSAGE, [10, 25, 40]), 2, False),
        (" ".join(PASSAGE.split()[20:33]), 2, False),
        (" ".join(PASSAGE.split()[20:32]), None, None),
        ("Name the longest river, anywhere!", 3, False),
        ("name the longest river", None, None),
        ("yes or no", None, None),
    ]
    texts = {
        n: f"{generate_text(50 + n, 30)} {case[0]} {generate_text(90 + n, 9)}"
        for n, case in enumerate(cases)
    }
    rules = LeakRules(max_filter_bytes=filter_bytes)
    rows = collect_by_doc_id(
        flag_contamination(documents(spark, texts), make_benchmark_df(spark), rules)
    )
    assert [(rows[n].item_id, rows[n].reparameterised) for n in texts] == [
        c[1:] for c in cases
    ]
    assert all(
        row.contaminated == (row.n_items == 1) == bool(row.item_id)
        for row in rows.values()
    )
    assert (rows[0].coverage, rows[6].coverage) == (1.0, 13 / 60)


def test_prompt_shared_by_all_documents_and_items_matches_every_item(spark):
    prompt = generate_text(2, 16)
    items = [(n, f"{prompt} {generate_text(100 + n, 24 + n % 9)}") for n in range(300)]
    texts = {
        n: f"{generate_text(1000 + n, n % 40)} {prompt} then {generate_text(9000 + n, 5)}"
        for n in range(3000)
    }
    texts[7] = f"{generate_text(3, 10)} {items[77][1]}"
    flagged_df = flag_contamination(
        documents(spark, texts), make_benchmark_df(spark, items)
    )
    match_counts = Counter(
        flagged_df.select("n_items", "item_id", "coverage").collect()
    )
    assert match_counts == {(300, 0, 16 / 40): 2999, (300, 77, 1.0): 1}


def test_leaked_items_with_shared_prompt_avoid_all_pairs_comparison(spark, monkeypatch):
    def covering_spy(hits_df, rules):
        pair_counts.append(hits_df.select("case", "item").distinct().count())
        return original_covering(hits_df, rules)

    pair_counts = []
    original_covering = alignments._covering
    monkeypatch.setattr(alignments, "_covering", covering_spy)
    items = [
        (n, f"{generate_text(2, 16)} {generate_text(100 + n, 24 + n % 9)}")
        for n in range(200)
    ]
    rows = collect_by_doc_id(
        flag_contamination(documents(spark, items), make_benchmark_df(spark, items))
    )
    assert [rows[n][2:5] for n, _ in items] == [(200, n, 1.0) for n, _ in items]
    assert sum(pair_counts) < 3 * len(items)


def test_grouped_matching_equals_per_item_matching(spark):
    def make_random_text(fragments: list[str]) -> str:
        names = rng.choices(["Ana", "Eva", "Luz"], k=4)
        numbers = rng.choices("123", k=3)
        question = QUESTION_TEMPLATE.format(
            *names[:3], numbers[0], "kg", *numbers[1:], "her", names[3]
        )
        return " ".join(rng.sample([*fragments, question], rng.randint(1, 3)))

    rng = Random(0)
    prompts = [generate_text(n, n_words) for n, n_words in enumerate([6, 9, 12, 16])]
    items = [
        (n or None, make_random_text([*prompts, generate_text(100 + n, n % 12)]))
        for n in range(120)
    ]
    texts = {
        n: make_random_text([*prompts, rng.choice(items)[1], generate_text(900 + n, 9)])
        for n in range(150)
    }
    docs_df = documents(spark, texts)
    benchmark_df = make_benchmark_df(spark, items)
    grouped_results, per_item_results = (
        collect_by_doc_id(
            flag_contamination(docs_df, benchmark_df, LeakRules(stock_uses=threshold))
        )
        for threshold in (12, 10_000)
    )
    assert grouped_results == per_item_results
    assert {row.reparameterised for row in per_item_results.values()} == {
        None,
        False,
        True,
    }


@pytest.mark.usefixtures("either_limits")
def test_edge_case_rows_are_flagged_independently(spark):
    leaked_texts = [
        generate_text(10, 80),
        generate_text(11, 80),
        generate_text(6, 60_000)[-300:],
    ]
    items = [
        (None, leaked_texts[0]),
        (2, leaked_texts[1]),
        (2, leaked_texts[1]),
        (3, leaked_texts[2]),
        (4, None),
        (5, ""),
    ]
    docs_df = make_edge_case_documents_df(spark)
    benchmark_df = make_benchmark_df(spark, items)
    is_leaked = [
        (text or "").endswith(tuple(leaked_texts)) for _, text in EDGE_CASE_ROWS
    ]
    flags = Counter(
        row[:3] for row in flag_contamination(docs_df, benchmark_df).collect()
    )
    assert flags == Counter(
        (row[0], leaked, leaked) for row, leaked in zip(EDGE_CASE_ROWS, is_leaked)
    )
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    expected = Counter(
        row for row, leaked in zip(EDGE_CASE_ROWS, is_leaked) if not leaked
    )
    assert Counter(row[:2] for row in clean_df.collect()) == expected


def test_empty_benchmark_flags_no_documents(spark):
    flagged_df = flag_contamination(
        documents(spark, {1: ORIGINAL_QUESTION, 2: None}), make_benchmark_df(spark, [])
    )
    assert [row.contaminated for row in flagged_df.collect()] == [False, False]
