"""DuckDB reference SQL for the bulletin queries."""

from lanegauge.plans.index_sql import BASKET_CTE
from lanegauge.sources.documents import LANE_KEYS


def _extract_json_double(json_expr: str, key: str) -> str:
    return f"nullif(({json_expr} ->> '{key}')::DOUBLE, 'NaN'::DOUBLE)"


def _format_abs_integer(value: str) -> str:
    return f"printf('%.0f', abs({value}))"


def _describe_change(pct: str) -> str:
    verb = f"if({pct} > 0, 'subió ', 'bajó ')"
    return f"if(abs({pct}) < 3, 'estable', {verb} || {_format_abs_integer(pct)} || '%')"


def _ends(shorten_expr: str, separator: str) -> str:
    """Build SQL for a title-cased lane label, applying ``shorten_expr`` to each ``town``."""
    endpoints = (
        f"list_transform(string_split(lane, ' → '), lambda town: {shorten_expr})"
    )
    tokens = (
        rf"regexp_extract_all(array_to_string({endpoints}, '{separator}'), '\pL+|\PL+')"
    )
    return f"array_to_string(list_transform({tokens}, lambda w: upper(w[1]) || lower(w[2:])), '')"


_HAS_SUFFICIENT_SUPPORT = (
    "coalesce(trips >= 500 AND (density >= 12 OR density IS NULL), false)"
)
_COST_PHRASE = "El costo de transportar carga"

DOCUMENTS_CTE = f"""
documents AS MATERIALIZED (
    SELECT doc_id, edition_id, written_at, file_name[8:13]::BIGINT AS month_key, body,
           body ->> 'mes_analizado' AS month,
           {_extract_json_double("body", "meses_disponibles")}::BIGINT AS months_available,
           {_extract_json_double("body", "factor_comun_pct")} AS factor_pct
    FROM (SELECT * REPLACE (TRY_CAST(body AS JSON) AS body) FROM index_files)
    WHERE json_type(body) = 'OBJECT'
),
entries AS (
    SELECT doc_id, key AS lane,
           {", ".join(f"{_extract_json_double('value', key)} AS {name}" for name, key in LANE_KEYS.items())}
    FROM documents, json_each(body -> 'corredores')
)"""

# Renders the bulletin text from the ``documents`` and ``entries`` CTEs.
BULLETIN_TEXT_CTE = rf"""
headlines AS (
    SELECT doc_id, lane, change_pct, residual_pct,
           CASE WHEN abs(residual_pct) >= 8
                THEN {_ends(r"regexp_extract(town, '\S+')", "–")}
                     || if(residual_pct > 0, ' subió ', ' bajó ') || {_format_abs_integer("change_pct")}
                     || '% mientras el mercado se movió ' || {_describe_change("factor_pct")}
                WHEN abs(factor_pct) < 3 THEN '{_COST_PHRASE} se mantuvo estable este mes'
                ELSE '{_COST_PHRASE} ' || {_describe_change("factor_pct")}
                     || ' en promedio, sin corredores fuera del patrón' END AS headline
    FROM documents JOIN entries USING (doc_id)
    WHERE factor_pct + change_pct + residual_pct IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY doc_id ORDER BY {_HAS_SUFFICIENT_SUPPORT} DESC, abs(residual_pct) DESC, lane
    )
),
summaries AS (
    SELECT doc_id, count(lane) AS lanes, count(lane) FILTER ({_HAS_SUFFICIENT_SUPPORT}) AS supported,
           count(lane) FILTER ({_HAS_SUFFICIENT_SUPPORT} AND abs(residual_pct) >= 8) AS standouts,
           '{_COST_PHRASE} se movió ' || {_describe_change("factor_pct")} || ' en promedio este mes'
           || if(standouts = 0, ', y ningún corredor importante se salió de ese patrón.',
                 '. ' || standouts
                 || ' corredor(es) se movieron con dinámica propia; ver la tabla.') AS summary
    FROM documents LEFT JOIN entries USING (doc_id)
    WHERE factor_pct IS NOT NULL GROUP BY doc_id, factor_pct
),
table_cells AS (
    SELECT doc_id, lane,
           row_number() OVER (
               PARTITION BY doc_id ORDER BY abs(residual_pct) DESC NULLS LAST, lane
           )::INTEGER AS position,
           {_ends("regexp_replace(town, ' [^ ]*$', '')", " → ")} AS lane_label,
           '$' || format('{{:,}}', printf('%.0f', rate)::BIGINT) AS rate_text,
           {_describe_change("change_pct")} AS change_text,
           if(abs(residual_pct) < 3, 'igual',
              {_format_abs_integer("residual_pct")} || if(residual_pct > 0, '% más', '% menos'))
           || ' que el promedio' AS versus_text,
           format('{{:,}}', trips::BIGINT) AS trips_text
    FROM entries
),
tables AS (
    SELECT doc_id,
           list(concat(lane_label, ' | ', rate_text, ' | ', change_text, ' | ', versus_text, ' | ',
                       trips_text) ORDER BY position) AS table_rows
    FROM table_cells GROUP BY doc_id
),
bulletins AS (
    SELECT doc_id, month, months_available, factor_pct, headline, summary,
           coalesce(table_rows, []) AS table_rows
    FROM documents LEFT JOIN headlines USING (doc_id) LEFT JOIN summaries USING (doc_id)
    LEFT JOIN tables USING (doc_id)
)"""

_ARCHIVE_CTE = f"""{DOCUMENTS_CTE},
archive AS (
    SELECT edition_id, month_key, lane, doc_id, factor_pct, rate, change_pct, residual_pct,
           trips::BIGINT AS trips, z, density
    FROM entries JOIN (
        SELECT DISTINCT ON (edition_id, month_key) * FROM documents
        ORDER BY written_at DESC, doc_id DESC
    ) USING (doc_id)
)"""

BULLETIN_HEADLINES = f"WITH {DOCUMENTS_CTE},{BULLETIN_TEXT_CTE} SELECT * FROM headlines"

BULLETIN_SUMMARIES = f"WITH {DOCUMENTS_CTE},{BULLETIN_TEXT_CTE} SELECT * FROM summaries"

BULLETIN_TABLE = f"WITH {DOCUMENTS_CTE},{BULLETIN_TEXT_CTE} SELECT * FROM table_cells"

SUPPORTED_LANES = f"""
WITH {DOCUMENTS_CTE}
SELECT doc_id, lane, trips::BIGINT AS trips, density, residual_pct,
       coalesce(abs(residual_pct) >= 8, false) AS standout
FROM entries WHERE {_HAS_SUFFICIENT_SUPPORT}"""

HEADLINE_GATE_BACKTEST = f"""
WITH {BASKET_CTE}
SELECT month_key,
       first(lane ORDER BY size DESC, lane) AS top_lane,
       first(residual_pct ORDER BY size DESC, lane) AS top_residual_pct,
       first(lane ORDER BY backed DESC, size DESC, lane) AS headline_lane,
       first(residual_pct ORDER BY backed DESC, size DESC, lane) AS headline_residual_pct,
       count(*) FILTER (backed) AS supported, count(*) FILTER (backed AND size >= 8) AS standouts
FROM (SELECT *, abs(residual_pct) AS size, {_HAS_SUFFICIENT_SUPPORT} AS backed FROM snapshots)
WHERE size IS NOT NULL GROUP BY month_key"""

STANDOUT_STREAKS = f"""
WITH {_ARCHIVE_CTE},
standouts AS (
    SELECT *, month_key // 100 * 12 + month_key % 100
              - row_number() OVER (PARTITION BY edition_id, lane ORDER BY month_key) AS streak
    FROM archive WHERE {_HAS_SUFFICIENT_SUPPORT} AND abs(residual_pct) >= 8
)
SELECT edition_id, lane, min(month_key) AS first_month, max(month_key) AS last_month,
       count(*) AS months, max(abs(residual_pct)) AS peak_pct,
       count(*) FILTER (sign(residual_pct) <> sign(earlier)) AS reversals
FROM (
    SELECT *, lag(residual_pct) OVER (PARTITION BY edition_id, lane, streak ORDER BY month_key)
                  AS earlier
    FROM standouts
)
GROUP BY edition_id, lane, streak HAVING count(*) >= 2"""

INDEX_ARCHIVE_MERGE = f"WITH {_ARCHIVE_CTE} SELECT * FROM archive"

DOCUMENT_REWRITES = f"""
WITH {DOCUMENTS_CTE},
rewritten AS (
    SELECT edition_id, month_key, count(*) AS writes,
           first(doc_id ORDER BY written_at, doc_id) AS first_doc_id,
           last(doc_id ORDER BY written_at, doc_id) AS last_doc_id,
           last(factor_pct ORDER BY written_at, doc_id)
               - first(factor_pct ORDER BY written_at, doc_id) AS factor_shift
    FROM documents GROUP BY ALL HAVING count(*) > 1
),
versions AS (
    SELECT last_doc_id, lane, bool_or(doc_id = first_doc_id) AS in_first,
           bool_or(doc_id = last_doc_id) AS in_last,
           count(DISTINCT ({", ".join(LANE_KEYS)})) > 1 AS differs
    FROM (SELECT *, unnest([first_doc_id, last_doc_id]) AS doc_id FROM rewritten)
    JOIN entries USING (doc_id) GROUP BY ALL
)
SELECT rewritten.*, coalesce(list(lane ORDER BY lane) FILTER (NOT in_first), []) AS entered,
       coalesce(list(lane ORDER BY lane) FILTER (NOT in_last), []) AS exited,
       coalesce(list(lane ORDER BY lane) FILTER (differs), []) AS changed
FROM rewritten LEFT JOIN versions USING (last_doc_id) GROUP BY ALL"""

ARCHIVE_CONSISTENCY = f"""
WITH {_ARCHIVE_CTE},
months_before AS (
    SELECT edition_id, month_key + if(month_key % 100 = 12, 89, 1) AS month_key, lane, rate AS old
    FROM archive WHERE rate > 0
)
SELECT edition_id, month_key, doc_id, count(lane) AS lanes,
       max(factor_pct) - median(change_pct) AS factor_gap,
       count(*) FILTER (abs(change_pct - factor_pct - residual_pct) > 0.1503) AS unbalanced_lanes,
       count(*) FILTER (
           abs(change_pct - 100 * ln(if(rate > 0, rate / old, NULL)))
               > 0.0501 + 5.01 / rate + 5.01 / old
       ) AS restated_lanes
FROM (
    SELECT DISTINCT ON (edition_id, month_key) edition_id, month_key, doc_id FROM documents
    ORDER BY written_at DESC, doc_id DESC
)
LEFT JOIN archive USING (edition_id, month_key, doc_id)
LEFT JOIN months_before USING (edition_id, month_key, lane) GROUP BY ALL"""
