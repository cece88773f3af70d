"""Rule-based quality filtering for documents and for hosts with high failure rates.

When most of a host's pages are low quality, those that pass the rules are rarely good either. Each
host's failure rate is shrunk towards a beta prior fitted across all hosts, so a few bad pages do
not get it rejected. Only built-in Spark functions are used; texts are read once and never shuffled.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    arrays_zip,
    coalesce,
    col,
    count_if,
    get,
    least,
    lit,
    regexp_count,
    sequence,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from lanegauge.cluster import materialize
from lanegauge.functions.binding import expand_struct, let
from lanegauge.llm.corpus import (
    NON_WHITESPACE_PATTERN,
    sanitize_text,
    anti_join_null_safe,
    split_on_whitespace,
)
from lanegauge.scale.skew import join_lookup

_SYMBOL_PATTERN = "[#*$%&|<>]"
_REPETITION_NGRAM_SIZE = 5
# Lower and upper bounds on the prior's effective sample size, in documents.
_PRIOR_STRENGTH_BOUNDS = (2.0, 1000.0)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for rejecting documents and hosts."""

    min_words: int = 10
    max_repeat_percent: int = 20
    max_symbols_per_word: float = 0.1
    max_dup_line_share: float = 0.5
    mean_word_length: tuple[float, float] = (2.0, 15.0)
    max_host_failure_rate: float = 0.5
    #: Posterior standard deviations by which a host must exceed the corpus rate to be rejected.
    host_sigmas: float = 2.0


def judge_documents(
    docs: DataFrame, host: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Evaluate the quality rules on every row of ``docs``; ``host`` names the domain column.

    Returns:
        ``doc_id``; the metrics from :func:`text_metrics`; ``base_failed`` (too few words or too
        much repetition); ``kept``, true if neither ``rule_failed`` (any rule) nor
        ``host_rejected``; ``host`` and its smoothed ``host_failure_rate``; and ``row_hash``, which
        distinguishes rows with the same id.

    Null or empty texts have no words and fail. Long texts are never truncated. Rows with a null
    host are subject to the document rules only. Duplicate rows, and rows with a null or shared
    ``doc_id``, are each evaluated and counted. A metric exactly at its threshold passes. Other
    columns are ignored. Empty input returns an empty DataFrame.
    """
    metrics = docs.select(
        "doc_id",
        col(host).cast("string").alias("host"),
        xxhash64("text", host).alias("row_hash"),
        expand_struct(text_metrics(sanitize_text())),
    )
    doc_results = materialize(metrics).withColumns(_failure_conditions(rules))
    host_results = evaluate_hosts(doc_results, rules)
    is_host_rejected = coalesce("host_rejected", lit(False))
    return join_lookup(doc_results, host_results, ["host"], "left").select(
        *[
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ],
        "base_failed",
        (~col("rule_failed") & ~is_host_rejected).alias("kept"),
        *["n_lines", "rule_failed", "host", "host_failure_rate"],
        is_host_rejected.alias("host_rejected"),
        "row_hash",
    )


def drop_low_quality(
    docs: DataFrame, host: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass :func:`judge_documents`, with all columns unchanged."""
    rejected = judge_documents(docs, host, rules).filter(~col("kept"))
    join_key = struct(
        docs["doc_id"], xxhash64(docs["text"], docs[host]).alias("row_hash")
    )
    return anti_join_null_safe(
        docs, join_key, rejected.select(struct("doc_id", "row_hash").alias("row"))
    )


def evaluate_hosts(
    doc_results: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each ``host``'s posterior mean ``rule_failed`` rate and whether it is rejected.

    A host is rejected if its rate exceeds the threshold and is significantly above the corpus rate.
    """
    host_counts = materialize(
        doc_results.filter(col("host").isNotNull())
        .groupBy("host")
        .agg(
            F.count("*").cast("double").alias("size"),
            count_if("rule_failed").alias("failed"),
        )
    )
    prior_mean, prior_strength = _fit_beta_prior(host_counts)
    posterior_strength = col("size") + prior_strength
    rate = (col("failed") + prior_mean * prior_strength) / posterior_strength
    stddev = sqrt(rate * (1 - rate) / (posterior_strength + 1))
    is_rejected = (rate > rules.max_host_failure_rate) & (
        rate - rules.host_sigmas * stddev > prior_mean
    )
    return host_counts.select(
        "host", rate.alias("host_failure_rate"), is_rejected.alias("host_rejected")
    )


def text_metrics(text: Column) -> Column:
    """Return a struct of counts computed over the full text.

    The fields are ``n_words``; ``word_chars`` (code points in words); ``n_symbols``; ``n_lines``
    (non-blank lines); ``n_dup_lines`` (those that duplicate an earlier line); and
    ``n_repeat_words`` (words covered by any 5-gram that occurs more than once).
    """

    def build_metrics(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit(_SYMBOL_PATTERN)),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
        }
        return struct(
            *[count.cast("long").alias(name) for name, count in counts.items()]
        )

    non_blank_lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(NON_WHITESPACE_PATTERN)
    )
    return let(
        split_on_whitespace(text),
        lambda words: let(non_blank_lines, lambda lines: build_metrics(words, lines)),
    )


def _count_repeated_words(words: Column) -> Column:
    starts = sequence(lit(0), F.size(words) - _REPETITION_NGRAM_SIZE)
    ngram_hashes = transform(
        starts,
        lambda start: xxhash64(
            *[words[start + k] for k in range(_REPETITION_NGRAM_SIZE)]
        ),
    )

    def count_from_hashes(hashes: Column) -> Column:
        by_hash = sort_array(arrays_zip(hashes.alias("hash"), starts.alias("start")))
        num_covered = let(let(by_hash, _repeated_ngram_starts), _count_covered_words)
        return when(
            F.size(array_distinct(hashes)) < F.size(hashes), num_covered
        ).otherwise(0)

    return when(
        F.size(words) > _REPETITION_NGRAM_SIZE, let(ngram_hashes, count_from_hashes)
    ).otherwise(0)


def _repeated_ngram_starts(by_hash: Column) -> Column:
    def is_repeated(ngram: Column, index: Column) -> Column:
        prev_ngram = get(by_hash, index - 1)
        next_ngram = get(by_hash, index + 1)
        return (prev_ngram["hash"] == ngram["hash"]) | (
            next_ngram["hash"] == ngram["hash"]
        )

    return sort_array(F.filter(by_hash, is_repeated)["start"])


def _count_covered_words(starts: Column) -> Column:
    """Count words covered by n-grams, clipping each at the next start to avoid double counting."""
    lengths = transform(
        starts,
        lambda start, index: least(
            get(starts, index + 1) - start, lit(_REPETITION_NGRAM_SIZE)
        ),
    )
    return aggregate(lengths, lit(0), lambda acc, length: acc + length)


def _failure_conditions(rules: QualityRules) -> dict[str, Column]:
    num_words = col("n_words")
    min_length, max_length = rules.mean_word_length
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * num_words
    base_failed = (num_words < rules.min_words) | is_repetitive
    other_failed = (
        (col("n_symbols") > rules.max_symbols_per_word * num_words)
        | (col("n_dup_lines") > rules.max_dup_line_share * col("n_lines"))
        | ~col("word_chars").between(min_length * num_words, max_length * num_words)
    )
    return {"base_failed": base_failed, "rule_failed": base_failed | other_failed}


def _fit_beta_prior(host_counts: DataFrame) -> tuple[float, float]:
    """Estimate the prior's mean and strength (in documents) by the beta-binomial method of moments.

    The more overdispersed the host failure rates are, the weaker the prior.
    """
    size = col("size")
    failed = col("failed").cast("double")
    totals = [
        F.sum(value) for value in (size, failed, size * size, failed * failed / size)
    ]
    num_hosts, num_docs, num_failures, sum_sq_sizes, weighted_sq_rates = (
        host_counts.agg(F.count("*"), *totals).first()
    )
    min_strength, max_strength = _PRIOR_STRENGTH_BOUNDS
    if not num_hosts:
        return 0.0, max_strength
    mean = num_failures / num_docs
    max_excess_variance = (
        mean * (1 - mean) * (num_docs - sum_sq_sizes / num_docs - (num_hosts - 1))
    )
    excess_variance = (
        weighted_sq_rates - num_failures * mean - mean * (1 - mean) * (num_hosts - 1)
    )
    if max_excess_variance <= 0 or excess_variance <= 0:
        return mean, max_strength
    return mean, min(
        max(max_excess_variance / excess_variance - 1, min_strength), max_strength
    )
