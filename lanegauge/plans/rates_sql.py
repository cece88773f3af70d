"""DuckDB SQL equivalents of the rate queries."""

from lanegauge.plans.inputs_sql import (
    LANE_MONTH_AGGREGATES,
    LANE_MONTHS_CTE,
    CHANGES_CTE,
    DENSITY_EXPR,
    RATE_EXPR,
    TRIPS_EXPR,
    build_changes_cte,
    round_half_even_sql,
)

_ROUTE_AGGREGATES = (
    f"count(DISTINCT lane) AS lanes, {TRIPS_EXPR} AS trips, {RATE_EXPR} AS rate"
)

LANE_MONTH_RATES = f"WITH {LANE_MONTHS_CTE} SELECT * FROM cells"

ROUTE_SERIES = f"""
WITH {LANE_MONTHS_CTE}
SELECT month_key, {_ROUTE_AGGREGATES}, {round_half_even_sql(RATE_EXPR, 0)} AS rate_pesos
FROM lane_rows WHERE regexp_matches(lane, 'ALBARIZ.*ZUMAR', 'i') GROUP BY month_key"""

_ROUTE_MEMBERS_CTE = f"""{LANE_MONTHS_CTE},
members AS (
    SELECT route_id, lane
    FROM route_watch JOIN (SELECT DISTINCT lane FROM cells) ON regexp_matches(lane, pattern, 'i')
)"""

WATCHLIST_SERIES = f"""
WITH {_ROUTE_MEMBERS_CTE}
SELECT route_id, month_key, {_ROUTE_AGGREGATES} FROM lane_rows JOIN members USING (lane) GROUP BY ALL"""

WATCHLIST_LANES = f"""
WITH {_ROUTE_MEMBERS_CTE}
SELECT route_id, lane, {TRIPS_EXPR} AS trips, avg(km) AS mean_km, {RATE_EXPR} AS rate
FROM lane_rows JOIN members USING (lane) GROUP BY ALL"""

ROUTE_DISTANCE_CHECK = f"""
WITH {LANE_MONTHS_CTE}
SELECT lane, count(*) AS row_count, count(DISTINCT km) AS distinct_km, min(km) AS min_km,
       max(km) AS max_km, first(km ORDER BY n DESC, km) AS usual_km,
       max(n) / count(*) AS usual_share,
       sum(kg) * avg(km) / nullif(sum(kg * km), 0) AS formula_ratio
FROM (SELECT *, count(*) OVER (PARTITION BY lane, km) AS n FROM lane_rows) GROUP BY lane"""

LANE_DENSITY_PROFILE = f"""
WITH {LANE_MONTHS_CTE},
loads AS (
    SELECT lane, quantile_cont(kg / 1000 / nullif(trips, 0), [0.25, 0.5, 0.75]) AS quartiles
    FROM lane_rows GROUP BY lane
)
SELECT lane, {DENSITY_EXPR} AS density, quartiles[1] AS p25, quartiles[2] AS p50, quartiles[3] AS p75,
       count(*) AS months, count(*) FILTER (trips > 0 AND kg < 12000 * trips) AS light_months
FROM cells JOIN loads USING (lane) GROUP BY lane, quartiles"""

LANE_HISTORY_GAPS = f"""
WITH {CHANGES_CTE},
priced AS (
    SELECT *, count(*) FILTER (change IS NULL) OVER w AS run, step - lag(step) OVER w - 1 AS gap
    FROM changes WHERE kg > 0 WINDOW w AS (PARTITION BY lane ORDER BY step)
)
SELECT lane, min(month_key) AS first_month, max(month_key) AS last_month, count(*) AS priced_months,
       count(change) AS changes, max(run_length) AS longest_run,
       coalesce(max(gap), 0) AS longest_gap
FROM (SELECT *, count(*) OVER (PARTITION BY lane, run) AS run_length FROM priced) GROUP BY lane"""

LANE_YEAR_OVER_YEAR = f"""
WITH {LANE_MONTHS_CTE},
trailing_years AS (
    SELECT lane, last_month AS month_key, count(DISTINCT month_key) AS months_in_window,
           {RATE_EXPR} AS trailing_rate
    FROM lane_rows JOIN (SELECT lane, month_key AS last_month FROM cells) USING (lane)
    WHERE month_key > last_month - 100 AND month_key <= last_month GROUP BY lane, last_month
)
SELECT lane, month_key, rate, rate_year_ago, rate / rate_year_ago AS year_ratio, months_in_window,
       trailing_rate
FROM cells JOIN trailing_years USING (lane, month_key)
LEFT JOIN (SELECT lane, month_key + 100 AS month_key, rate AS rate_year_ago FROM cells)
    USING (lane, month_key)"""

COMMODITY_MIX_EFFECT = f"""
WITH {CHANGES_CTE},
goods AS (SELECT month_key, lane, commodity_code, {LANE_MONTH_AGGREGATES} FROM lane_rows GROUP BY ALL),
like_for_like AS (
    SELECT later.month_key, later.lane, count(*) AS codes,
           sum(earlier.kg * later.rate) / sum(earlier.kg * earlier.rate) AS price_ratio
    FROM goods later JOIN axis USING (month_key)
    JOIN goods earlier ON earlier.month_key = previous_month AND earlier.lane = later.lane
        AND earlier.commodity_code IS NOT DISTINCT FROM later.commodity_code
    WHERE earlier.rate + later.rate IS NOT NULL GROUP BY ALL
)
SELECT month_key, lane, rate / previous_rate AS rate_ratio, coalesce(codes, 0) AS matched,
       price_ratio, rate_ratio / price_ratio AS mix_ratio
FROM changes LEFT JOIN like_for_like USING (month_key, lane) WHERE change IS NOT NULL"""

COMMODITY_FACTORS = f"""
WITH {LANE_MONTHS_CTE},
goods AS (
    SELECT month_key, lane, commodity_code, {LANE_MONTH_AGGREGATES}
    FROM lane_rows WHERE commodity_code IS NOT NULL GROUP BY ALL
),{build_changes_cte("goods", "lane, commodity_code")}
SELECT commodity_code, month_key, count(*) AS lanes, {TRIPS_EXPR} AS trips, median(change) AS factor,
       100 * exp(sum(median(change)) OVER (PARTITION BY commodity_code ORDER BY month_key)) AS level
FROM changes WHERE change IS NOT NULL GROUP BY commodity_code, month_key"""

WEIGHTED_CHAIN_INDEX = f"""
WITH {CHANGES_CTE},
weights AS (
    SELECT month_key, lane,
           (paid / sum(paid) OVER w + previous_paid / sum(previous_paid) OVER w) / 2 AS weight
    FROM changes WHERE change IS NOT NULL WINDOW w AS (PARTITION BY month_key)
)
SELECT month_key, count(weight) AS lanes, exp(sum(weight * change)) AS link,
       100 * product(coalesce(link, 1)) OVER (ORDER BY month_key) AS level,
       sum(if(weight IS NULL, 0, paid)) / sum(paid) AS coverage
FROM changes LEFT JOIN weights USING (month_key, lane) GROUP BY month_key"""

DEPARTMENT_RATES = f"""
WITH {LANE_MONTHS_CTE},
flows AS (
    SELECT lane_rows.*, coalesce(o.department, '(unknown)') AS source,
           coalesce(d.department, '(unknown)') AS target
    FROM lane_rows LEFT JOIN towns o ON o.town_code = origin_code
    LEFT JOIN towns d ON d.town_code = dest_code WHERE kg > 0
)
SELECT month_key, level, origin_department, dest_department, count(DISTINCT lane) AS lanes,
       {TRIPS_EXPR} AS trips, sum(paid) AS paid, sum(kg / 1000 * km) AS tonne_km,
       sum(paid) / sum(kg / 1000 * km) AS rate
FROM (
    SELECT *, unnest(['pair', 'origin', 'nation']) AS level,
           unnest([source, source, '(all)']) AS origin_department,
           unnest([target, '(all)', '(all)']) AS dest_department
    FROM flows
)
GROUP BY ALL"""

DIRECTION_IMBALANCE = f"""
WITH {LANE_MONTHS_CTE},
yearly AS (
    SELECT (month_key // 100)::INTEGER AS year, origin_name, dest_name, {LANE_MONTH_AGGREGATES}
    FROM lane_rows GROUP BY ALL
)
SELECT ab.year, ab.origin_name AS town_a, ab.dest_name AS town_b, ab.trips AS trips_ab,
       ba.trips AS trips_ba, ab.rate AS rate_ab, ba.rate AS rate_ba,
       ab.trips / nullif(ab.trips + ba.trips, 0) AS share_ab, ab.rate / ba.rate AS rate_ratio
FROM yearly ab
JOIN yearly ba ON (ba.year, ba.origin_name, ba.dest_name) = (ab.year, ab.dest_name, ab.origin_name)
WHERE ab.origin_name < ab.dest_name"""
