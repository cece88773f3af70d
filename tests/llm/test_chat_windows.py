"""Tests for chat window token budgets and lossless round trips. All turns are synthetic."""

from collections import defaultdict
from random import Random

import pytest
from pyspark.sql.functions import col, lit

from lanegauge.llm import chat_windows
from lanegauge.llm.chat_windows import (
    WindowRules,
    format_windows,
    extract_loss_texts,
    parse_turns,
)

SCHEMA = "conv_id long, turn long, role string, text string"
SPECIAL_TOKENS = [
    "<|end|>\n",
    "<|turn|>",
    "<|text|>",
    "</s>",
    "<s>",
    "[INST]",
    "[/INST]",
    "<<SYS>>",
]
TEXT_FRAGMENTS = [
    *SPECIAL_TOKENS,
    "<",
    "|",
    "[",
    "\\",
    "\\\\",
    "/s>",
    "INST]",
    "$1",
    "\n",
    "🚚",
    "hola ",
]
SMALL_WINDOW_RULES = WindowRules(
    max_tokens=60, history_turns=2, history_tokens=30, segment_turns=8
)


def collect_windows(spark, rows: list[tuple], rules: WindowRules) -> dict[int, list]:
    turns_df = spark.createDataFrame(rows, SCHEMA)
    extra_columns = {
        name: lit("extra")
        for name in ("tokens", "turns", "system", "segment", "position")
    }
    text_col = col("text")
    windows_df = format_windows(turns_df.withColumns(extra_columns), rules).withColumns(
        {
            "turns": parse_turns(text_col),
            "loss": extract_loss_texts(text_col, col("loss_spans")),
        }
    )
    windows_by_conv = defaultdict(list)
    for window in windows_df.orderBy("position").collect():
        windows_by_conv[window.conv_id].append(window)
    return windows_by_conv


def get_new_turns(windows: list) -> list[tuple]:
    return [
        tuple(turn) for window in windows for turn in window.turns[window.n_repeated :]
    ]


def test_windows_match_hand_computed_example(spark):
    roles = ["system", "user", "assistant", "user", "assistant"]
    rows = [(1, turn, role, f"{turn}" * 20) for turn, role in enumerate(roles)]
    first, second = collect_windows(
        spark, rows, WindowRules(max_tokens=40, history_turns=1)
    )[1]
    assert [turn.text[0] for turn in first.turns] == ["0", "1", "2", "3"]
    assert second.text == "".join(
        f"<|turn|>{roles[turn]}<|text|>{str(turn) * 20}<|end|>\n" for turn in (0, 3, 4)
    )
    assert (first.n_tokens, second.n_tokens, second.n_repeated) == (40, 30, 2)
    assert (first.loss, second.loss) == (["2" * 20], ["4" * 20])


def test_windows_respect_budget_repeat_history_and_round_trip(spark):
    rng, conversations = Random(0), {}
    for conv_id in range(60):
        roles = ["system"] * (conv_id % 2) + ["user", "assistant"] * rng.randint(1, 15)
        texts = [
            "".join(rng.choices(TEXT_FRAGMENTS, k=rng.choice([0, 3, 9, 50])))
            for _ in roles
        ]
        conversations[conv_id] = list(zip(roles, texts, strict=True))
    rows = [
        (conv_id, turn_number, *turn)
        for conv_id, turns in conversations.items()
        for turn_number, turn in enumerate(turns, start=conv_id // 2 % 12 - 3)
    ]
    windows_by_conv = collect_windows(
        spark, rng.sample(rows, len(rows)), SMALL_WINDOW_RULES
    )
    for conv_id, turns in conversations.items():
        windows, system_turns, offset = (
            windows_by_conv[conv_id],
            turns[: conv_id % 2],
            0,
        )
        assert get_new_turns(windows) == turns
        targets = [text for role, text in turns if role == "assistant"]
        assert [text for window in windows for text in window.loss] == targets
        for window in windows:
            n_new = window.n_turns - window.n_repeated
            n_history = window.n_repeated - len(system_turns)
            if offset:
                assert (
                    0
                    <= n_history
                    <= min(SMALL_WINDOW_RULES.history_turns, offset - len(system_turns))
                )
                assert (
                    window.turns[: window.n_repeated]
                    == system_turns + turns[offset - n_history : offset]
                )
            assert window.over_budget == (
                window.n_tokens > SMALL_WINDOW_RULES.max_tokens
            )
            assert not window.over_budget or window.n_turns <= len(system_turns) + 1
            offset += n_new
    later_windows = [
        window for windows in windows_by_conv.values() for window in windows[1:]
    ]
    assert any(
        window.position.number == 0 and window.n_repeated > 1
        for window in later_windows
    )


@pytest.mark.usefixtures("either_limits")
def test_turn_number_gaps_do_not_affect_windows(spark):
    roles = ["system"] + ["user", "assistant"] * 10
    turn_numbers_by_conv = {
        1: range(21),
        2: range(-5000, 16_000, 1000),
        3: [*range(10), *range(11, 22)],
        None: [-(2**63), *range(19), None],
    }
    rows = [
        (conv_id, turn_number, roles[index], f"turn {index}")
        for conv_id, turn_numbers in turn_numbers_by_conv.items()
        for index, turn_number in enumerate(turn_numbers)
    ]
    windows_by_conv = collect_windows(spark, rows, SMALL_WINDOW_RULES)
    for conv_id in turn_numbers_by_conv:
        assert [window[1:] for window in windows_by_conv[conv_id]] == [
            window[1:] for window in windows_by_conv[1]
        ]


def test_escaping_removes_control_tokens_and_round_trips(spark):
    rng = Random(1)
    texts = [("".join(rng.choices(TEXT_FRAGMENTS, k=8)),) for _ in range(2000)]
    escaped_col = chat_windows.escape_control_tokens(col("text"))
    df = spark.createDataFrame(texts, "text string")
    for text, escaped, unescaped in df.select(
        "text", escaped_col, chat_windows.unescape(escaped_col)
    ).collect():
        assert unescaped == text and not any(
            token in escaped for token in SPECIAL_TOKENS
        )


@pytest.mark.parametrize(
    "rules", [SMALL_WINDOW_RULES, WindowRules()], ids=["small", "usual"]
)
def test_handles_edge_case_rows(spark, rules):
    long_text = "palabra " * 100_000
    rows = [
        *[
            (1, None, "user", "last"),
            (1, 0, None, None),
            (1, 1, "user", "b"),
            (1, 1, "user", "a"),
        ],
        *[(2, 0, "system", "rules")] * 2,
        *[(2, 7, "assistant", "same")] * 30,
        (2, 8, "user", "after the ties"),
        (None, -(2**63), "assistant", long_text),
        (None, 5, "<|text|>", ""),
    ]
    windows_by_conv = collect_windows(spark, rows, rules)
    assert get_new_turns(windows_by_conv[1]) == [
        ("", ""),
        ("user", "a"),
        ("user", "b"),
        ("user", "last"),
    ]
    assert get_new_turns(windows_by_conv[2]) == [row[2:] for row in rows if row[0] == 2]
    assert get_new_turns(windows_by_conv[None]) == [
        ("assistant", long_text),
        ("<|text|>", ""),
    ]
    assert not collect_windows(spark, [], rules)


@pytest.mark.usefixtures("tight_limits")
def test_plan_shuffles_turns_once_and_has_no_python_udfs(spark, sample_dir, capsys):
    format_windows(spark.read.parquet(f"{sample_dir}/conversations.parquet")).explain(
        "formatted"
    )
    plan_nodes = capsys.readouterr().out.split("\n\n")
    exchange_inputs = [
        node.splitlines()[1] for node in plan_nodes if ") Exchange\n" in node
    ]
    assert (
        sum("text#" in columns or "turns#" in columns for columns in exchange_inputs)
        == 1
    )
    assert not any("Python" in node or "Arrow" in node for node in plan_nodes)
