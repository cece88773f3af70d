"""Common table expressions (CTEs) and SQL helpers shared by the DuckDB queries."""

from lanegauge.schema import FIELDS, MEASURES, REQUIRED_HEADERS, Field


def round_half_even_sql(expr: str, decimals: int) -> str:
    """Return SQL that rounds the exact binary value of ``expr``, with ties to even."""
    return f"(printf('%.{decimals}f', {expr})::DOUBLE + 0.0)"


def number(column: str) -> str:
    """Return SQL that parses a text column as a finite double, or null if it is not one."""
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    cast_expr = f"TRY_CAST({column} AS DOUBLE)"
    return f"if(regexp_full_match({column}, '{pattern}') AND isfinite({cast_expr}), {cast_expr}, NULL)"


def _cast_field(field: Field) -> str:
    if field.type == "bigint":
        return f"TRY_CAST(trunc({number(field.cell)}) AS BIGINT)"
    return number(field.cell) if field.type == "double" else field.cell


ELIGIBILITY_PREDICATE = """
    vehicle_config ILIKE '%tractocam%' AND paid > 0 AND zero_value_trips = 0 AND liquid_trips = 0
    AND km >= 200 AND (origin_code <> dest_code OR origin_code IS NULL OR dest_code IS NULL)"""

LANE_EXPR = "origin_name || ' → ' || dest_name"
RATE_EXPR = "sum(paid) / nullif(sum(kg) / 1000 * avg(km), 0)"
TRIPS_EXPR = "coalesce(sum(trips), 0)::BIGINT"
DENSITY_EXPR = "coalesce(sum(kg), 0) / 1000 / nullif(sum(trips), 0)"

LANE_MONTH_AGGREGATES = f"""
    count(*) AS row_count, {TRIPS_EXPR} AS trips, coalesce(sum(kg), 0) AS kg, sum(paid) AS paid,
    avg(km) AS mean_km, {RATE_EXPR} AS rate, {DENSITY_EXPR} AS density"""


def build_lane_months_cte(source: str, prefix: str = "") -> str:
    """Build the ``lane_rows`` (eligible shipments) and ``cells`` (lane-month aggregates) CTEs."""
    return f"""
{prefix}lane_rows AS (SELECT *, {LANE_EXPR} AS lane FROM {source} WHERE {ELIGIBILITY_PREDICATE} AND lane IS NOT NULL),
{prefix}cells AS (SELECT month_key, lane, {LANE_MONTH_AGGREGATES} FROM {prefix}lane_rows GROUP BY ALL)"""


def build_month_axis_cte(source: str) -> str:
    """Build the ``axis`` CTE: each distinct month with its row number and the previous one."""
    return f"""
axis AS (
    SELECT month_key, row_number() OVER w AS step, lag(month_key) OVER w AS previous_month
    FROM (SELECT DISTINCT month_key FROM {source}) WINDOW w AS (ORDER BY month_key)
)"""


def build_changes_cte(source: str, series_key: str = "lane") -> str:
    """Build the ``axis`` and ``changes`` (log rate change) CTEs over monthly aggregates."""
    return f"""{build_month_axis_cte(source)},
changes AS (
    SELECT *, ln(rate) - ln(previous_rate) AS change
    FROM {source} JOIN axis USING (month_key)
    LEFT JOIN (
        SELECT {series_key}, month_key AS previous_month, rate AS previous_rate, paid AS previous_paid
        FROM {source}
    ) USING ({series_key}, previous_month)
)"""


LANE_MONTHS_CTE = build_lane_months_cte("shipments")
CHANGES_CTE = f"{LANE_MONTHS_CTE},{build_changes_cte('cells')}"

LANDING_CTE = rf"""
files AS (
    SELECT *, nullif(regexp_extract(file_name, '^EstadisticasRNDC_([0-9]{{6}})\.xlsx$', 1), '')
                  AS digits,
           digits::BIGINT AS month_key
    FROM drop_files
),
named AS (SELECT * FROM files WHERE digits IS NOT NULL),
typed AS (
    SELECT file_id, {", ".join(f"{_cast_field(field)} AS {field.name}" for field in FIELDS)}
    FROM drop_rows
),
measure_cells AS (
    SELECT row_id, file_id, unnest({[field.header for field in MEASURES]}) AS column_name,
           unnest([{", ".join(field.cell for field in MEASURES)}]) AS cell
    FROM drop_rows SEMI JOIN named USING (file_id)
),
offences AS (
    SELECT row_id, column_name, file_id,
           if({number("cell")} IS NULL, 'not_numeric', 'negative') AS problem, cell
    FROM measure_cells WHERE cell IS NOT NULL AND coalesce({number("cell")} < 0, true)
    UNION ALL
    SELECT row_id, 'MES', file_id, 'wrong_month', mes
    FROM drop_rows JOIN named USING (file_id) WHERE mes IS DISTINCT FROM digits
),
sizes AS (
    SELECT file_id, month_key, count(row_id) AS row_count,
           coalesce((count(row_id) - count(mercancia)) / nullif(count(row_id), 0), 0) AS unlabelled
    FROM named LEFT JOIN drop_rows USING (file_id) GROUP BY ALL
)"""

VALIDATION_CTE = f"""{LANDING_CTE},
cell_checks AS (
    SELECT unnest(['not_numeric', 'negative']) AS problem, column_name,
           2 * position + unnest([1, 2]) AS turn
    FROM unnest({[field.header for field in MEASURES]}) WITH ORDINALITY m(column_name, position)
    UNION ALL SELECT 'wrong_month', 'MES', 99
),
observations AS (
    SELECT file_id, 'missing_columns' AS check_name, column_name, 1 AS turn,
           (NOT coalesce(list_contains(header, column_name), false))::DOUBLE AS observed,
           if(observed > 0, 'fail', 'pass') AS outcome
    FROM (SELECT file_id, header, unnest({REQUIRED_HEADERS}) AS column_name FROM named)
    UNION ALL
    SELECT file_id, 'too_few_rows', '*', 2, row_count, if(row_count < 10, 'fail', 'pass') FROM sizes
    UNION ALL
    SELECT file_id, problem, column_name, turn, count(row_id), if(count(row_id) > 0, 'fail', 'pass')
    FROM (SELECT file_id, unnest((SELECT list(c) FROM cell_checks c), recursive := true) FROM named)
    LEFT JOIN offences USING (file_id, problem, column_name) GROUP BY ALL
    UNION ALL
    SELECT file_id, 'null_rate', 'MERCANCIA', 100, unlabelled, if(unlabelled > 0.1, 'warn', 'pass')
    FROM sizes
),
first_failures AS (
    SELECT file_id, check_name AS reason, list(column_name ORDER BY column_name) AS headers
    FROM observations WHERE outcome = 'fail' GROUP BY file_id, check_name, turn
    QUALIFY turn = min(turn) OVER (PARTITION BY file_id)
),
verdicts AS (
    SELECT file_id, month_key, reason IS NULL AS valid, reason,
           if(reason IN ('missing_columns', 'not_numeric', 'negative'), headers, []) AS bad_columns,
           row_count, reason IS NULL AND unlabelled > 0.1 AS warned
    FROM sizes LEFT JOIN first_failures USING (file_id)
)"""

LOAD_DECISIONS_CTE = f"""{VALIDATION_CTE},
decisions AS (
    SELECT file_id, month_key, reason,
           CASE WHEN month_key > min(if(valid, NULL, month_key)) OVER () THEN 'not_tried'
                WHEN valid THEN 'loaded' ELSE 'rejected' END AS status
    FROM verdicts ANTI JOIN shipments USING (month_key)
),
loaded_rows AS (
    SELECT * FROM typed WHERE file_id IN (SELECT file_id FROM decisions WHERE status = 'loaded')
)"""
