"""DuckDB SQL for the data quality queries."""

from lanegauge.plans.inputs_sql import (
    LANE_MONTHS_CTE,
    LANDING_CTE,
    LOAD_DECISIONS_CTE,
    TRIPS_EXPR,
    VALIDATION_CTE,
    build_lane_months_cte,
)
from lanegauge.schema import FIELDS, Field


def _missing_months_sql(months_col: str) -> str:
    range_expr = f"range(list_min({months_col}), list_max({months_col}))"
    missing_predicate = (
        f"m % 100 BETWEEN 1 AND 12 AND NOT list_contains({months_col}, m)"
    )
    return f"coalesce(list_filter({range_expr}, lambda m: {missing_predicate}), [])"


def _column_profile_sql(field: Field) -> str:
    name = field.name
    numeric_stats = (
        f"count(*) FILTER ({name} = 0), min({name})::DOUBLE, max({name})::DOUBLE"
    )
    return f"""
    SELECT month_key, '{name}', count(*), count(*) - count({name}), count(DISTINCT {name}),
           {"NULL, NULL, NULL" if field.type == "string" else numeric_stats}
    FROM shipments GROUP BY month_key"""


DISCOVER_WORKBOOKS = rf"""
WITH files AS (
    SELECT folder_id, file_name, landed_at,
           TRY_CAST(regexp_extract(
               file_name, '^EstadisticasRNDC_([0-9]{{4}}(0[1-9]|1[0-2]))\.xlsx$', 1
           ) AS BIGINT) AS month_key
    FROM workbooks
),
folders AS (
    SELECT folder_id, count(month_key) AS months, min(month_key) AS first_month,
           max(month_key) AS last_month, list(month_key) FILTER (month_key IS NOT NULL) AS present,
           coalesce(list(month_key ORDER BY month_key) FILTER (late), []) AS late_months,
           coalesce(list(file_name ORDER BY file_name) FILTER (month_key IS NULL), [])
               AS stray_names
    FROM (
        SELECT *, EXISTS (
            FROM files later WHERE later.folder_id = f.folder_id
            AND later.month_key > f.month_key AND later.landed_at < f.landed_at
        ) AS late
        FROM files f
    )
    GROUP BY folder_id
)
SELECT folder_id, months, first_month, last_month, {_missing_months_sql("present")} AS missing_months,
       late_months, stray_names
FROM folders"""

DROP_CHECK_REPORT = f"WITH {VALIDATION_CTE} SELECT * EXCLUDE (turn) FROM observations"

DROP_VERDICTS = f"WITH {VALIDATION_CTE} SELECT * FROM verdicts"

DROP_MONTH_CONTENTS = f"""
WITH {LANDING_CTE}
SELECT file_id, mes, count(*) AS row_count,
       count(*) / sum(count(*)) OVER (PARTITION BY file_id) AS share,
       CASE WHEN digits IS NULL THEN 'unnamed'
            WHEN regexp_full_match(mes, '[0-9]{{4}}(0[1-9]|1[0-2])') IS NOT TRUE THEN 'invalid'
            WHEN mes = digits THEN 'same' WHEN mes < digits THEN 'earlier'
            ELSE 'later' END AS relation
FROM drop_rows JOIN files USING (file_id) GROUP BY file_id, mes, digits"""

DROP_ROW_COUNT_STATS = f"""
WITH {LANDING_CTE}
SELECT count(*) AS files, min(row_count) AS min_rows,
       first(month_key ORDER BY row_count, month_key) AS min_month, max(row_count) AS max_rows,
       first(month_key ORDER BY row_count DESC, month_key) AS max_month,
       trunc(median(row_count))::BIGINT AS median_rows
FROM sizes"""

REVISION_AUDIT = f"""
WITH {LANDING_CTE},
stored_rows AS (SELECT file_id, shipments.* FROM shipments JOIN named USING (month_key)),
counted AS (
    SELECT * EXCLUDE (side), count(*) FILTER (side = 'store') AS stored_copies,
           count(*) FILTER (side = 'file') AS file_copies
    FROM (SELECT *, 'store' AS side FROM stored_rows
          UNION ALL SELECT *, 'file' FROM typed SEMI JOIN stored_rows USING (file_id))
    GROUP BY ALL
)
SELECT * FROM counted WHERE stored_copies <> file_copies"""

STORE_COVERAGE = f"""
SELECT row_count, months,
       strftime(strptime(list_min(present)::TEXT, '%Y%m'), '%Y-%m') AS first_month,
       strftime(strptime(list_max(present)::TEXT, '%Y%m'), '%Y-%m') AS last_month,
       list_transform({_missing_months_sql("present")}, lambda k: printf('%04d-%02d', k // 100, k % 100))
           AS missing_months
FROM (
    SELECT count(*) AS row_count, count(DISTINCT month_key) AS months,
           list(DISTINCT month_key) AS present
    FROM shipments
)"""

MONTHLY_COLUMN_PROFILE = f"""
SELECT * FROM ({" UNION ALL ".join(map(_column_profile_sql, FIELDS[1:]))}) AS profile(
    month_key, column_name, row_count, null_count, distinct_count, zero_count, min_value, max_value
)"""

REPEATED_ROW_AUDIT = """
SELECT month_key, sum(n)::BIGINT AS row_count, count(*) AS distinct_rows,
       count(*) FILTER (n > 1) AS repeated_groups, max(n) AS max_copies,
       coalesce(sum((n - 1) * trips), 0)::BIGINT AS surplus_trips,
       coalesce(sum((n - 1) * paid), 0) AS surplus_paid
FROM (SELECT *, count(*) AS n FROM shipments GROUP BY ALL) GROUP BY month_key"""

ELIGIBILITY_FUNNEL = f"""
SELECT month_key,
       CASE WHEN (vehicle_config ILIKE '%tractocam%') IS NOT TRUE THEN 'vehicle'
            WHEN (paid > 0) IS NOT TRUE THEN 'unpaid'
            WHEN (zero_value_trips = 0) IS NOT TRUE THEN 'zero_value'
            WHEN (liquid_trips = 0) IS NOT TRUE THEN 'liquid'
            WHEN (km >= 200) IS NOT TRUE THEN 'short'
            WHEN origin_code = dest_code THEN 'same_town'
            WHEN origin_name || dest_name IS NULL THEN 'no_lane' ELSE 'eligible' END AS outcome,
       count(*) AS row_count, {TRIPS_EXPR} AS trips, coalesce(sum(paid), 0) AS paid,
       count(*) / sum(count(*)) OVER (PARTITION BY month_key) AS row_share
FROM shipments GROUP BY month_key, outcome"""

TOWN_NAME_CONFLICTS = """
WITH pairs AS (
    SELECT town_code, name, count(*) AS mentions
    FROM (SELECT origin_code AS town_code, origin_name AS name FROM shipments
          UNION ALL SELECT dest_code, dest_name FROM shipments)
    WHERE town_code IS NOT NULL AND name IS NOT NULL GROUP BY ALL
)
SELECT *, count(*) OVER (PARTITION BY town_code) AS names_for_code,
       count(*) OVER (PARTITION BY name) AS codes_for_name,
       first_value(name) OVER (PARTITION BY town_code ORDER BY mentions DESC, name) AS usual_name
FROM (SELECT *, town_code IN (SELECT town_code FROM towns) AS listed FROM pairs)
QUALIFY names_for_code > 1 OR codes_for_name > 1 OR NOT listed"""

ROW_RATE_OUTLIERS = f"""
WITH {LANE_MONTHS_CTE}
SELECT month_key, lane, commodity_code, trips, kg, km, paid, row_rate,
       exp(median(x) OVER cell) AS typical_rate,
       0.6745 * (x - median(x) OVER cell) / greatest(mad(x) OVER cell, 0.02) AS z
FROM (SELECT *, paid / (kg / 1000 * km) AS row_rate, ln(row_rate) AS x FROM lane_rows WHERE kg > 0)
WINDOW cell AS (PARTITION BY month_key, lane)
QUALIFY count(*) OVER cell >= 5 AND abs(z) > 3.5"""

DROP_SCHEMA_DRIFT = f"""
WITH {LANDING_CTE},
headers AS (
    SELECT file_id, month_key, list_filter(coalesce(header, []), lambda n: n IS NOT NULL) AS names,
           first_value(names) OVER (
               ORDER BY file_name GLOB 'EstadisticasRNDC_*.xlsx' DESC, file_name
           ) AS baseline,
           (SELECT count(*) FROM drop_rows WHERE drop_rows.file_id = files.file_id) AS row_count
    FROM files
)
SELECT file_id, month_key, row_count, len(names)::INTEGER AS column_count,
       list_sort(list_distinct(list_filter(baseline, lambda n: n NOT IN names))) AS missing_columns,
       list_sort(list_distinct(list_filter(names, lambda n: n NOT IN baseline))) AS extra_columns
FROM headers"""

MONTH_RECONCILIATION = f"""
WITH {LOAD_DECISIONS_CTE}
SELECT month_key, landed_at, coalesce(n, 0) AS stored_rows, published_at,
       CASE WHEN reason IS NOT NULL THEN 'download_again'
            WHEN status = 'not_tried' THEN 'blocked'
            WHEN n IS NULL THEN if(landed_at IS NULL, 'restore', 'ingest')
            WHEN published_at IS NULL THEN 'publish'
            WHEN landed_at > published_at THEN 'compare' END AS next_step
FROM named LEFT JOIN decisions USING (file_id, month_key)
FULL JOIN (SELECT month_key, count(*) AS n FROM shipments GROUP BY ALL) USING (month_key)
FULL JOIN (SELECT month_key, max(published_at) AS published_at FROM published_months GROUP BY ALL)
    USING (month_key)"""

REPEAT_RATE_IMPACT = f"""
WITH {LANE_MONTHS_CTE},{build_lane_months_cte("(SELECT DISTINCT * FROM shipments)", "distinct_")}
SELECT month_key, lane, cells.row_count, once.row_count AS distinct_rows, cells.rate,
       once.rate AS distinct_rate
FROM cells JOIN distinct_cells once USING (month_key, lane)
WHERE cells.row_count > once.row_count"""
