"""End-to-end tests for each CLI command. All text, including abuse and credentials, is synthetic."""

from collections.abc import Callable
from itertools import count

import pytest
from pyspark.sql import DataFrame

from lanegauge.llm.cli import main
from lanegauge.llm.queries import TOKENIZER_FILE
from tests.llm.corpora import collect_by_doc_id, documents, generate_text

TEXTS = {
    1: generate_text(1, 60),
    2: generate_text(1, 60),
    3: "too short",
    4: f"{generate_text(4, 20)} password=0a1b2c3d",
}


@pytest.fixture
def run(spark, tmp_path) -> Callable[..., str]:
    """Provide a runner that passes DataFrames as Parquet paths and returns the output path."""
    paths = (str(tmp_path / f"table-{number}") for number in count())

    def to_cli_arg(argument: DataFrame | str) -> str:
        if isinstance(argument, str):
            return argument
        argument.write.parquet(path := next(paths))
        return path

    def run_command(
        command: str, input_df: DataFrame, *options: DataFrame | str
    ) -> str:
        main(
            [
                command,
                to_cli_arg(input_df),
                output_path := next(paths),
                *map(to_cli_arg, options),
            ]
        )
        return output_path

    return run_command


def test_filter_commands_write_retained_documents(spark, run):
    docs_df = documents(spark, TEXTS, lang=["en", "en", "en", "es"])
    benchmark_df = spark.createDataFrame(
        [(1, generate_text(4, 20))], "item_id long, text string"
    )
    spanish_only_rules = '{"budget_share": 1, "targets": {"lang": {"es": 1}}}'
    for command, options, expected_ids in [
        ("quality-rules", ["--rules", '{"min_words": 30}'], {1, 2}),
        ("near-duplicates", [], {1, 3, 4}),
        ("decontaminate", ["--benchmark", benchmark_df], {1, 2, 3}),
        ("mix", ["--rules", spanish_only_rules], {4}),
    ]:
        assert (
            set(collect_by_doc_id(spark.read.parquet(run(command, docs_df, *options))))
            == expected_ids
        )


def test_transform_commands_write_per_row_results(spark, run):
    def run_and_collect(command: str, *options: str) -> dict:
        return collect_by_doc_id(
            spark.read.parquet(run(command, documents(spark, TEXTS), *options))
        )

    assert run_and_collect("secrets")[4].text.endswith("password=[REDACTED]")
    assert [
        finding.kind for finding in run_and_collect("secrets", "--report")[4].findings
    ] == ["assign"]
    assert run_and_collect("passages")[2].n_removed == 60
    assert run_and_collect("tokens", "--tokenizer", TOKENIZER_FILE, "--limit", "1")[
        3
    ] == (3, 9, 2, True)
    turns_df = spark.sql(
        "SELECT 1 AS conv_id, 0 AS turn, 'user' AS role, 'hola' AS text"
    )
    assert spark.read.parquet(run("chats", turns_df)).first().n_turns == 1


@pytest.mark.parametrize(
    ("kind", "label"), [("quality", "quality"), ("toxicity", "toxic")]
)
def test_saved_model_scores_unseen_corpus(spark, run, kind, label):
    def make_corpus_df(doc_ids: range) -> DataFrame:
        return documents(
            spark, {n: generate_text(n, 10) + " zwakk" * (n % 2) for n in doc_ids}
        )

    labels_df = spark.range(100).selectExpr("id AS doc_id", f"id % 2 AS {label}")
    model_path = run(f"train-{kind}", make_corpus_df(range(100)), "--labels", labels_df)
    scores_df = spark.read.parquet(
        run(f"score-{kind}", make_corpus_df(range(200, 206)), "--model", model_path)
    )
    assert set(collect_by_doc_id(scores_df.filter("score >= 0.5"))) == {201, 203, 205}


def test_rejects_existing_output_path_and_unknown_rule(spark, tmp_path, capsys):
    for options, message in [
        ([], "exists already"),
        (["--rules", '{"width": 9}'], "'width'"),
    ]:
        with pytest.raises(SystemExit):
            main(["passages", "unread", str(tmp_path), *options])
        assert message in capsys.readouterr().err
