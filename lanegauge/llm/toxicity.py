"""Toxicity scoring based on the clauses that a finite-state grammar detects as attacks.

An attack's weight is its context factor from :mod:`lanegauge.llm.toxic_grammar` times the lexicon
weight of its insult. Weights are negative log probabilities of being non-toxic, so they are summed
over all clauses and a text scores ``1 - exp(-total)``.

The lexicon is seeded with a few common insults and extended with words and stems from labelled
texts, in whichever languages they use. Spark counts every term, the most discriminative become
candidates, and a sparse noisy-OR model fits their weights through the grammar, so words that only
co-occur with insults get no weight.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from lanegauge.cluster import scratch_tables
from lanegauge.llm import ragged
from lanegauge.llm.batches import map_slices, map_text
from lanegauge.llm.toxic_grammar import (
    FUNCTION_WORDS,
    HARM,
    INSULT,
    OTHER,
    QUOTE,
    GrammarWeights,
    Transducer,
    build_attack_grammar,
)
from lanegauge.llm.words import Words, split_terms

# Common insults. At this weight, an insult is toxic only when targeted, intensified or repeated.
SEED_LEXICON = dict.fromkeys(
    "asshole bastard bitch cretin dumbass idiot idiots imbecile jerk moron morons scumbag stupid "
    "estúpido gilipollas idiota imbécil abruti connard crétin imbécile arschloch dummkopf "
    "trottel".split(),
    0.5,
)

_STEM_LENGTHS = (4, 5, 6, 7)
_CLAUSE_DELIMITERS = b".!?;\n"
# Noisy-OR leak weight, which accounts for toxicity not explained by any term.
_BACKGROUND_RATE = 0.005


class Attacks(NamedTuple):
    """Row index, clause index, grammar weight and lexicon indices (-1 if none) of each attack."""

    rows: np.ndarray
    clauses: np.ndarray
    factors: np.ndarray
    entries: np.ndarray


@dataclass(frozen=True)
class LexiconRules:
    """Candidate selection thresholds and regularisation settings for lexicon training."""

    min_toxic_documents: int = 2
    min_toxic_share: float = 0.6
    max_candidates: int = 5_000
    penalty: float = 1.0
    iterations: int = 500
    min_weight: float = 0.01


class ToxicityModel:
    """An attack grammar plus a lexicon of lowercase words and stems. Stems end in ``*``."""

    def __init__(
        self,
        lexicon: Mapping[str, float] = SEED_LEXICON,
        weights: GrammarWeights = GrammarWeights(),
    ) -> None:
        self.lexicon = dict(lexicon)
        self.weights = weights
        self.grammar = build_attack_grammar(weights)

    def assess(self, text: Column | str = "text") -> Column:
        """Return a struct of the full text's ``score`` (0 to 1) and ``n_clauses`` with attacks.

        Null or empty text scores 0. The score depends only on the text, so duplicates score equally.
        """
        terms = pa.array(self.lexicon, pa.large_string())
        term_weights = np.array([*self.lexicon.values(), 0.0])

        def score_batch(texts: pa.Array) -> pa.Array:
            row_ids, clause_ids, factors, term_ids = find_attacks(
                texts, terms, self.grammar
            )
            is_threat = (term_ids < 0).all(axis=1)
            weights = factors * (term_weights[term_ids].sum(axis=1) + is_threat)
            scores = 1 - np.exp(-np.bincount(row_ids, weights, len(texts)))
            counts = np.bincount(
                row_ids[ragged.is_run_start(clause_ids)], minlength=len(texts)
            )
            return pa.StructArray.from_arrays([scores, counts], ["score", "n_clauses"])

        return map_text(text, score_batch, "struct<score: double, n_clauses: long>")


def train_toxicity_model(
    examples: DataFrame,
    rules: LexiconRules = LexiconRules(),
    weights: GrammarWeights = GrammarWeights(),
) -> ToxicityModel:
    """Train a model by extending the seed lexicon with terms from labelled examples.

    Expects the output of :func:`lanegauge.llm.labels.build_training_examples`, which caps the
    sample size and handles nulls, duplicates and extra columns. Only the candidate terms and their
    per-example weights are collected to the driver. Ties between candidates go to the term that
    sorts first. With no examples, the model uses the seed lexicon.
    """
    with scratch_tables(examples.sparkSession) as store:
        train_df = store(examples.select("doc_id", "text", "label"))
        terms = sorted({*SEED_LEXICON, *_select_candidate_terms(train_df, rules)})
        exposures = _compute_term_exposures(
            train_df, terms, build_attack_grammar(weights)
        ).toArrow()
    sorted_exposures = exposures.sort_by(
        [("doc_id", "ascending"), ("term", "ascending")]
    )
    term_weights = _fit_noisy_or(
        sorted_exposures, np.array([SEED_LEXICON.get(t, 0.0) for t in terms]), rules
    )
    selected_ids = np.flatnonzero(term_weights >= rules.min_weight)
    return ToxicityModel(
        {terms[i]: float(term_weights[i]) for i in selected_ids}, weights
    )


def find_attacks(texts: pa.Array, terms: pa.Array, grammar: Transducer) -> Attacks:
    """Run the grammar over every clause that contains an insult or a ``HARM`` verb."""
    for quote_char in "“”„«»":
        texts = pc.replace_substring(texts, quote_char, '"')
    words = split_terms(texts)
    vocabulary = pc.utf8_lower(words.vocabulary)
    term_ids = np.column_stack(
        [_index_in(form, terms) for form in _words_and_stems(vocabulary)]
    )
    symbols = _function_word_symbols(vocabulary)
    symbols[(term_ids >= 0).any(axis=1) & (symbols == OTHER)] = INSULT
    symbols = symbols[words.ids]

    boundaries = np.union1d(
        np.flatnonzero(np.isin(words.data, list(_CLAUSE_DELIMITERS))), words.bounds
    )
    quotes = _find_paired_quotes(words)
    triggers = words.starts[(symbols == INSULT) | (symbols == HARM)]
    matches = [
        (position, clause_id, factor)
        for clause_id in np.unique(
            np.searchsorted(boundaries, triggers, "right") - 1
        ).tolist()
        for position, factor in _parse_clause(
            words, symbols, quotes, boundaries[clause_id : clause_id + 2], grammar
        )
    ]
    positions, clause_ids, factors = np.array(matches).reshape(-1, 3).T
    positions = positions.astype(np.intp)
    return Attacks(
        words.owners[positions], clause_ids, factors, term_ids[words.ids[positions]]
    )


def _find_paired_quotes(words: Words) -> np.ndarray:
    """Return the byte offsets of quotation marks paired within a line, ignoring unmatched ones."""
    quotes = np.flatnonzero(words.data == ord('"'))
    line_breaks = np.union1d(np.flatnonzero(words.data == ord("\n")), words.bounds)
    line_offsets = np.searchsorted(quotes, line_breaks)
    return np.delete(quotes, line_offsets[1:][np.diff(line_offsets) % 2 == 1] - 1)


def _parse_clause(
    words: Words,
    symbols: np.ndarray,
    quotes: np.ndarray,
    byte_range: np.ndarray,
    grammar: Transducer,
) -> Iterable[tuple[int, float]]:
    """Run the grammar over a byte range, prepending the opening mark of any quote still open."""
    start, end = np.searchsorted(words.starts, byte_range)
    quote_start, quote_end = np.searchsorted(quotes, byte_range)
    clause_quotes = quotes[quote_start - quote_start % 2 : quote_end]
    order = np.argsort(np.concatenate((words.starts[start:end], clause_quotes)))
    clause = np.concatenate((symbols[start:end], np.full(len(clause_quotes), QUOTE)))[
        order
    ]
    return (
        (start + order[i], factor) for i, factor in grammar.attacks(clause.tolist())
    )


def _words_and_stems(words: pa.Array) -> list[pa.Array]:
    """Return the words and their prefix stems. A stem is null unless shorter than its word."""
    lengths, forms = pc.utf8_length(words), [words]
    for length in _STEM_LENGTHS:
        stems = pc.utf8_rpad(pc.utf8_slice_codeunits(words, 0, length), length + 1, "*")
        forms.append(pc.if_else(pc.greater(lengths, length), stems, None))
    return forms


def _index_in(values: pa.Array, value_set: pa.Array) -> np.ndarray:
    return pc.index_in(values, value_set).fill_null(-1).to_numpy()


def _function_word_symbols(words: pa.Array) -> np.ndarray:
    symbols = {
        word: symbol
        for symbol, word_list in FUNCTION_WORDS.items()
        for word in word_list.split()
    }
    return np.array([*symbols.values(), OTHER])[
        _index_in(words, pa.array(symbols, words.type))
    ]


def _select_candidate_terms(examples: DataFrame, rules: LexiconRules) -> list[str]:
    """Select terms found mostly in toxic examples, ranked by toxic minus clean document count.

    A stem with the same counts as a longer term is dropped, as it could only add false positives.
    """
    toxic, clean = col("toxic"), col("clean")
    counts = map_slices(
        examples, _count_terms, "term string, toxic long, clean long", 4 << 20
    )
    totals = counts.groupBy("term").agg(
        F.sum(toxic).alias("toxic"), F.sum(clean).alias("clean")
    )
    eligible = totals.filter(
        (toxic >= rules.min_toxic_documents)
        & (toxic >= rules.min_toxic_share * (toxic + clean))
    )
    top_terms = eligible.orderBy(desc(toxic - clean), "term").limit(
        rules.max_candidates
    )
    term_counts = {row.term: (row.toxic, row.clean) for row in top_terms.collect()}
    stems = (
        (term, f"{term[:length]}*") for term in term_counts for length in _STEM_LENGTHS
    )
    redundant = {
        stem
        for term, stem in stems
        if stem != term and term_counts.get(stem) == term_counts[term]
    }
    return [term for term in term_counts if term not in redundant]


def _count_terms(batch: pa.RecordBatch) -> dict:
    """Compute the toxic and clean document frequency of each word and stem in a batch."""
    words = split_terms(batch["text"])
    forms = _words_and_stems(pc.utf8_lower(words.vocabulary))
    terms = pa.concat_arrays(forms).dictionary_encode()
    ids = terms.indices.fill_null(-1).to_numpy().reshape(len(forms), -1)[:, words.ids]
    pair_keys = np.sort((ids.astype(np.int64) * len(batch) + words.owners)[ids >= 0])
    term_ids, row_ids = np.divmod(pair_keys[ragged.is_run_start(pair_keys)], len(batch))
    is_toxic = batch["label"].to_numpy()[row_ids] == 1
    return {
        "term": terms.dictionary,
        "toxic": np.bincount(term_ids[is_toxic], minlength=len(terms.dictionary)),
        "clean": np.bincount(term_ids[~is_toxic], minlength=len(terms.dictionary)),
    }


def _compute_term_exposures(
    examples: DataFrame, terms: list[str], grammar: Transducer
) -> DataFrame:
    """Sum the grammar weights of attacks per example and term."""
    lexicon = pa.array(terms, pa.large_string())

    def build_exposure_rows(batch: pa.RecordBatch) -> dict:
        row_ids, _, factors, term_ids = find_attacks(batch["text"], lexicon, grammar)
        attack_ids, form_ids = np.nonzero(term_ids >= 0)
        return {
            "doc_id": batch["doc_id"].take(row_ids[attack_ids]),
            "label": batch["label"].take(row_ids[attack_ids]),
            "term": term_ids[attack_ids, form_ids],
            "factor": factors[attack_ids],
        }

    attacks = map_slices(
        examples, build_exposure_rows, "doc_id long, label int, term int, factor double"
    )
    return attacks.groupBy("doc_id", "label", "term").agg(
        F.sum("factor").alias("factor")
    )


def _fit_noisy_or(
    exposures: pa.Table, min_weights: np.ndarray, rules: LexiconRules
) -> np.ndarray:
    """Maximise the concave L1-penalised log-likelihood using expectation-maximisation."""
    doc_ids, labels, term_ids, factors = (
        column.to_numpy() for column in exposures.columns
    )
    row_ids = np.cumsum(ragged.is_run_start(doc_ids)) - 1
    penalised_exposure = (
        np.bincount(term_ids, factors, len(min_weights)) + rules.penalty
    )
    weights = np.ones(len(min_weights))
    for _ in range(rules.iterations):
        rates = factors * weights[term_ids]
        p_toxic = -np.expm1(-_BACKGROUND_RATE - np.bincount(row_ids, rates))
        expected_counts = np.bincount(
            term_ids, labels * rates / p_toxic[row_ids], len(min_weights)
        )
        weights = np.maximum(expected_counts / penalised_exposure, min_weights)
    return weights
