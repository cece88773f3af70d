"""DuckDB SQL for the expected output of the streaming jobs once all input is processed."""

from lanegauge.plans.bulletins_sql import DOCUMENTS_CTE
from lanegauge.plans.index_sql import BASKET_CTE
from lanegauge.plans.inputs_sql import LANE_MONTHS_CTE, LANDING_CTE, TRIPS_EXPR

STREAM_DROP_CHECKS = f"""
WITH {LANDING_CTE},
faults AS (
    SELECT file_id, month_key,
           count(DISTINCT row_id) FILTER (problem = 'not_numeric') AS not_numeric_rows,
           count(DISTINCT row_id) FILTER (problem = 'negative') AS negative_rows,
           count(DISTINCT row_id) FILTER (problem = 'wrong_month') AS wrong_month_rows
    FROM named LEFT JOIN offences USING (file_id) GROUP BY ALL
)
SELECT * FROM faults JOIN (
    SELECT file_id, count(*) AS row_count, count(*) - count(commodity) AS unlabelled_rows,
           {TRIPS_EXPR} AS trips
    FROM typed GROUP BY file_id
) USING (file_id)"""

STREAM_LANE_RATES = f"""
WITH {LANE_MONTHS_CTE} SELECT month_key, lane, row_count, trips, rate, density FROM cells"""

STREAM_INDEX_REFRESH = f"""
WITH {BASKET_CTE} SELECT lane, month_key, rate, change, factor, residual FROM panel WHERE is_latest"""

STREAM_LATEST_MOVERS = f"""
WITH {DOCUMENTS_CTE}
SELECT edition_id,
       row_number() OVER (PARTITION BY doc_id ORDER BY abs(residual_pct) DESC, lane)::INTEGER
           AS position,
       doc_id, month_key, lane, rate, change_pct, residual_pct
FROM entries JOIN (
    SELECT DISTINCT ON (edition_id) * FROM documents
    ORDER BY month_key DESC, written_at DESC, doc_id DESC
) USING (doc_id)
WHERE residual_pct IS NOT NULL QUALIFY position <= 5"""
