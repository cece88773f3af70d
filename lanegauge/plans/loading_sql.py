"""DuckDB SQL that reproduces the results of the loading queries."""

from lanegauge.plans.bulletins_sql import BULLETIN_TEXT_CTE
from lanegauge.plans.index_sql import SINGLE_RUN_CTE
from lanegauge.plans.inputs_sql import (
    LANE_MONTHS_CTE,
    ELIGIBILITY_PREDICATE,
    LANDING_CTE,
    LANE_EXPR,
    LOAD_DECISIONS_CTE,
    TRIPS_EXPR,
    VALIDATION_CTE,
    build_lane_months_cte,
    round_half_even_sql,
)

INGEST_NEW_MONTHS = f"""
WITH {LOAD_DECISIONS_CTE}
SELECT file_id, file_name, files.month_key,
       coalesce(status, if(digits IS NULL, 'skipped', 'already_loaded')) AS status,
       if(status = 'rejected', reason, NULL) AS reason,
       coalesce(rows_written, 0) AS rows_written, coalesce(trips_written, 0) AS trips_written
FROM files LEFT JOIN decisions USING (file_id)
LEFT JOIN (
    SELECT file_id, count(*) AS rows_written, {TRIPS_EXPR} AS trips_written FROM loaded_rows GROUP BY ALL
) USING (file_id)"""

MONTHLY_CYCLE = f"""
WITH {LOAD_DECISIONS_CTE},
enlarged AS (FROM shipments UNION ALL SELECT * EXCLUDE (file_id) FROM loaded_rows),
{build_lane_months_cte("enlarged")},
{SINGLE_RUN_CTE},
documents AS (
    SELECT run AS doc_id, printf('%04d-%02d', month_key // 100, month_key % 100) AS month,
           step AS months_available, {round_half_even_sql("100 * factor", 1)} AS factor_pct
    FROM factors WHERE is_latest
),
entries AS (SELECT run AS doc_id, * FROM snapshots WHERE is_latest),{BULLETIN_TEXT_CTE}
SELECT month,
       ARRAY(SELECT month_key FROM decisions WHERE status = 'loaded' ORDER BY 1) AS months_loaded,
       months_available, factor_pct, headline, summary, table_rows
FROM bulletins"""

PUBLISH_EXTRACTS = f"""
SELECT month_key, count(*) AS row_count, {TRIPS_EXPR} AS trips, coalesce(sum(kg), 0) AS kg,
       coalesce(sum(paid), 0) AS paid
FROM shipments ANTI JOIN published_months USING (month_key) GROUP BY month_key"""

_VALID_ROWS_CTE = f"""{VALIDATION_CTE},
supplied AS (SELECT * FROM typed WHERE file_id IN (SELECT file_id FROM verdicts WHERE valid))"""

_MONTHLY_TOTALS_SELECT = (
    "SELECT month_key, count(*) AS size, coalesce(sum(paid), 0) AS paid"
)

RELOAD_CORRECTED_MONTHS = f"""
WITH {_VALID_ROWS_CTE}
SELECT month_key,
       CASE WHEN valid THEN 'replaced' WHEN NOT valid THEN 'refused' ELSE 'untouched' END AS action,
       stored.size AS rows_before, if(valid, fresh.size, stored.size) AS rows_after,
       stored.paid AS paid_before, if(valid, fresh.paid, stored.paid) AS paid_after
FROM ({_MONTHLY_TOTALS_SELECT} FROM shipments GROUP BY ALL) AS "stored"
LEFT JOIN ({_MONTHLY_TOTALS_SELECT} FROM supplied GROUP BY ALL) AS fresh USING (month_key)
LEFT JOIN verdicts USING (month_key)"""

LANE_MONTH_UPSERT = f"""
WITH {_VALID_ROWS_CTE},{LANE_MONTHS_CTE},{build_lane_months_cte("supplied", "fresh_")},
merged AS (FROM fresh_cells UNION ALL FROM cells ANTI JOIN supplied USING (month_key))
SELECT month_key, lane,
       CASE WHEN month_key NOT IN (SELECT month_key FROM supplied) THEN 'kept'
            WHEN cells.row_count IS NULL THEN 'inserted'
            WHEN merged.row_count IS NULL THEN 'deleted' ELSE 'updated' END AS action,
       merged.row_count, merged.trips, merged.rate
FROM cells FULL JOIN merged USING (month_key, lane)"""

QUARANTINE_BAD_ROWS = f"WITH {LANDING_CTE} SELECT * FROM offences"

ELIGIBLE_SHIPMENTS = f"""
SELECT make_date(month_key // 100, month_key % 100, 1) AS period, {LANE_EXPR} AS lane,
       vehicle_config, commodity_code, trips, kg, km, paid
FROM shipments WHERE {ELIGIBILITY_PREDICATE}"""

COMMODITY_LABEL_FILL = """
SELECT commodity_code,
       first(commodity ORDER BY n DESC, commodity) FILTER (commodity IS NOT NULL) AS label,
       count(commodity) AS labels, sum(n)::BIGINT AS row_count,
       coalesce(sum(n) FILTER (commodity IS NULL), 0)::BIGINT AS unlabelled_rows,
       if(labels > 0, unlabelled_rows, 0) AS filled_rows
FROM (SELECT commodity_code, commodity, count(*) AS n FROM shipments GROUP BY ALL)
WHERE commodity_code IS NOT NULL GROUP BY commodity_code"""
