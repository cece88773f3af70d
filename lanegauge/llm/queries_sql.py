"""Brute-force DuckDB implementations of the corpus queries that can be expressed in SQL."""

import string

_WORD = r"'[^\x20\x09-\x0D]+'"
_LOWER_CASE = f"translate(text, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def _ngrams_sql(width: int, text: str = "text") -> str:
    """Build CTEs with each word's 1-based ``place`` and the n-gram ``phrase`` starting there."""
    return f"""
split AS (SELECT doc_id, regexp_extract_all(coalesce({text}, ''), {_WORD}) AS items FROM documents),
words AS (
    SELECT doc_id, len(items) AS size, unnest(items) AS word, generate_subscripts(items, 1) AS place
    FROM split
),
windows AS (
    SELECT *, place + {width - 1} <= size AS whole, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND {width - 1} FOLLOWING
    ) AS phrase
    FROM words
)"""


def _coverage_sql(width: int, condition: str) -> str:
    """Build CTEs that flag words ``covered`` by a full-width window matching ``condition``."""
    return f"""{_ngrams_sql(width)},
marked AS (
    SELECT *, bool_or(opens) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN {width - 1} PRECEDING AND CURRENT ROW
    ) AS covered
    FROM (SELECT doc_id, place, word, whole AND {condition} AS opens FROM windows)
)"""


NEAR_DUPLICATES = f"""
WITH RECURSIVE {_ngrams_sql(5, _LOWER_CASE)},
shingles AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS n
    FROM (SELECT DISTINCT doc_id, phrase FROM windows WHERE whole OR place = 1)
),
links AS (
    SELECT a.doc_id AS source, b.doc_id AS target FROM shingles a JOIN shingles b USING (phrase)
    GROUP BY a.doc_id, b.doc_id, a.n, b.n HAVING 100 * count(*) >= 75 * (a.n + b.n - count(*))
),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT target, other FROM reached JOIN links ON source = doc_id WHERE other < target
)
SELECT doc_id, coalesce(n, 0) AS n_shingles, component_id, doc_id = component_id AS kept
FROM (SELECT doc_id, min(other) AS component_id FROM reached GROUP BY doc_id)
LEFT JOIN (SELECT DISTINCT doc_id, n FROM shingles) USING (doc_id)"""

REPEATED_PASSAGES = f"""
WITH {_coverage_sql(50, "doc_id > min(doc_id) OVER (PARTITION BY phrase)")}
SELECT doc_id, count(word) AS n_words, count(*) FILTER (covered) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT covered), ''))
           AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id) GROUP BY doc_id"""

QUALITY_VERDICTS = f"""
WITH {_coverage_sql(5, "count(*) OVER (PARTITION BY doc_id, phrase) > 1")},
by_word AS (
    SELECT doc_id, count(word) AS n_words, coalesce(sum(length(word)), 0)::BIGINT AS word_chars,
           count(*) FILTER (covered) AS n_repeat_words
    FROM documents LEFT JOIN marked USING (doc_id) GROUP BY doc_id
),
by_text AS (
    SELECT doc_id, source AS host, coalesce(text, '') AS body,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           list_filter(split(body, chr(10)), lambda line: regexp_matches(line, {_WORD})) AS lines,
           len(lines) AS n_lines, len(lines) - len(list_distinct(lines)) AS n_dup_lines
    FROM documents
),
judged AS (
    SELECT *, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
           base_failed OR n_symbols > 0.1 * n_words OR n_dup_lines > 0.5 * n_lines
               OR word_chars NOT BETWEEN 2 * n_words AND 15 * n_words AS rule_failed
    FROM by_word JOIN by_text USING (doc_id)
),
hosts AS (
    SELECT host, count(*)::DOUBLE AS n, count(*) FILTER (rule_failed) AS failed,
           sum(failed) OVER () / sum(n) OVER () AS mean
    FROM judged WHERE host IS NOT NULL GROUP BY host
),
prior AS (
    SELECT sum(n * (failed / n - mean) ^ 2 / nullif(mean * (1 - mean), 0)) - count(*) + 1 AS excess,
           sum(n) - sum(n * n) / sum(n) - count(*) + 1 AS room,
           if(excess > 0 AND room > 0, least(greatest(room / excess - 1, 2), 1000), 1000) AS weight
    FROM hosts
),
verdicts AS (
    SELECT host, (failed + mean * weight) / (n + weight) AS p,
           p > 0.5 AND p - 2 * sqrt(p * (1 - p) / (n + weight + 1)) > mean AS rejected
    FROM (SELECT *, (SELECT weight FROM prior) AS weight FROM hosts)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
       NOT rule_failed AND rejected IS NOT true AS kept, n_lines, rule_failed, host,
       p AS host_failure_rate, rejected IS true AS host_rejected
FROM judged LEFT JOIN verdicts USING (host)"""
