"""Apply one training-data operator to a Parquet table, and write its result to a new folder."""

import argparse
import json
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession

from lanegauge import build_session
from lanegauge.llm import model_store
from lanegauge.llm.alignments import LeakRules
from lanegauge.llm.chat_windows import WindowRules, format_windows
from lanegauge.llm.decontamination import drop_contaminated, flag_contamination
from lanegauge.llm.labels import MAX_EXAMPLES, build_training_examples
from lanegauge.llm.mixing import MixRules, mix_corpus, mixture_plan
from lanegauge.llm.near_duplicates import (
    NearDuplicateRules,
    drop_near_duplicates,
    near_duplicate_classes,
)
from lanegauge.llm.quality_classifier import FtrlRules, train_quality_model
from lanegauge.llm.quality_rules import QualityRules, drop_low_quality, judge_documents
from lanegauge.llm.repeated_passages import PassageRules, remove_repeated_passages
from lanegauge.llm.secret_scan import redact_secrets, scan_secrets
from lanegauge.llm.token_counts import count_tokens, load_merge_table
from lanegauge.llm.toxicity import LexiconRules, train_toxicity_model
from lanegauge.sources.paths import escape_glob, exists


class Job(NamedTuple):
    """A command's session and parsed options."""

    spark: SparkSession
    options: argparse.Namespace

    def read(self, path: str | None = None) -> DataFrame:
        """A Parquet table, by default the command's input."""
        return self.spark.read.parquet(escape_glob(path or self.options.table))

    def write(self, result: DataFrame) -> None:
        """Store the command's result."""
        result.write.parquet(self.options.out)


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the command that the arguments name. An output that exists is refused before any work."""
    parser = _build_parser()
    options = parser.parse_args(arguments)
    spark = build_session()
    if exists(spark, options.out):
        parser.error(f"{options.out} exists already")
    options.run(Job(spark, options))


def _quality_rules(job: Job) -> None:
    """Drop the documents that break a rule or come from a bad host."""
    operator = judge_documents if job.options.report else drop_low_quality
    job.write(operator(job.read(), job.options.host, job.options.rules))


def _near_duplicates(job: Job) -> None:
    """Keep one document of each group of copies and near copies."""
    operator = near_duplicate_classes if job.options.report else drop_near_duplicates
    job.write(operator(job.read(), job.options.rules))


def _passages(job: Job) -> None:
    """Cut out the passages that an earlier document holds."""
    job.write(remove_repeated_passages(job.read(), job.options.rules))


def _decontaminate(job: Job) -> None:
    """Drop the documents that hold a benchmark item."""
    operator = flag_contamination if job.options.report else drop_contaminated
    job.write(operator(job.read(), job.read(job.options.benchmark), job.options.rules))


def _secrets(job: Job) -> None:
    """Blank out credentials."""
    operator = scan_secrets if job.options.report else redact_secrets
    job.write(operator(job.read(), job.options.min_score))


def _tokens(job: Job) -> None:
    """Count each document's tokens."""
    job.write(
        count_tokens(
            job.read(), load_merge_table(job.options.tokenizer), job.options.limit
        )
    )


def _chats(job: Job) -> None:
    """Format conversations as training windows."""
    job.write(format_windows(job.read(), job.options.rules))


def _mix(job: Job) -> None:
    """Draw documents to meet target shares of sources, languages and topics."""
    operator = mixture_plan if job.options.plan else mix_corpus
    job.write(operator(job.read(), job.options.rules))


def _train_quality(job: Job) -> None:
    """Fit a quality model to labelled documents."""
    model = train_quality_model(
        _load_training_examples(job, "quality"), job.options.rules
    )
    model_store.save_quality_model(job.spark, model, job.options.out)


def _train_toxicity(job: Job) -> None:
    """Fit a toxicity model to labelled documents."""
    model = train_toxicity_model(
        _load_training_examples(job, "toxic"), job.options.rules
    )
    model_store.save_toxicity_model(job.spark, model, job.options.out)


def _score_quality(job: Job) -> None:
    """Score documents with a stored quality model."""
    _write_scores(
        job, model_store.load_quality_model(job.spark, job.options.model).score()
    )


def _score_toxicity(job: Job) -> None:
    """Score documents with a stored toxicity model."""
    model = model_store.load_toxicity_model(job.spark, job.options.model)
    _write_scores(job, model.assess()["score"])


def _load_training_examples(job: Job, label: str) -> DataFrame:
    labels = job.read(job.options.labels)
    return build_training_examples(job.read(), labels, label, job.options.max_examples)


def _write_scores(job: Job, score: Column) -> None:
    job.write(job.read().select("doc_id", score.alias("score")))


_OPTIONS = {
    "--report": {
        "action": "store_true",
        "help": "write a verdict per row, not the documents",
    },
    "--plan": {
        "action": "store_true",
        "help": "write the tokens per level, not the documents",
    },
    "--host": {
        "default": "source",
        "help": "the column that names a document's domain",
    },
    "--benchmark": {"required": True, "help": "a Parquet table of item_id and text"},
    "--min-score": {
        "type": float,
        "default": 0.5,
        "help": "from which a literal is a secret",
    },
    "--tokenizer": {"required": True, "help": "a byte-level BPE file in TOKENIZER_DIR"},
    "--limit": {"type": int, "default": 1024, "help": "the tokens that fit a context"},
    "--labels": {
        "required": True,
        "help": "a Parquet table of doc_id, quality and toxic",
    },
    "--max-examples": {
        "type": int,
        "default": MAX_EXAMPLES,
        "help": "the most to learn from",
    },
    "--model": {"required": True, "help": "the folder that training wrote"},
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="python -m lanegauge.llm", description=__doc__
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        name: str, run: Callable[[Job], None], rules: type | None, *options: str
    ) -> None:
        command = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        command.set_defaults(run=run)
        command.add_argument("table", help="a Parquet file or folder")
        command.add_argument("out", help="a new folder for the result")
        for option in options:
            command.add_argument(option, **_OPTIONS[option])
        if rules:
            purpose = f"a JSON object of the fields of {rules.__name__} to change"
            command.add_argument(
                "--rules", type=_make_rules_parser(rules), default=rules(), help=purpose
            )

    add("quality-rules", _quality_rules, QualityRules, "--host", "--report")
    add("near-duplicates", _near_duplicates, NearDuplicateRules, "--report")
    add("passages", _passages, PassageRules)
    add("decontaminate", _decontaminate, LeakRules, "--benchmark", "--report")
    add("secrets", _secrets, None, "--min-score", "--report")
    add("tokens", _tokens, None, "--tokenizer", "--limit")
    add("chats", _chats, WindowRules)
    add("mix", _mix, MixRules, "--plan")
    add("train-quality", _train_quality, FtrlRules, "--labels", "--max-examples")
    add("train-toxicity", _train_toxicity, LexiconRules, "--labels", "--max-examples")
    add("score-quality", _score_quality, None, "--model")
    add("score-toxicity", _score_toxicity, None, "--model")
    return parser


def _make_rules_parser(rules: type) -> Callable[[str], object]:
    def read(text: str) -> object:
        try:
            return rules(**json.loads(text))
        except (TypeError, ValueError) as error:
            raise argparse.ArgumentTypeError(str(error)) from error

    return read
