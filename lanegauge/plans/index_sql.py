"""DuckDB SQL for the index queries."""

from lanegauge.plans.inputs_sql import (
    LANE_MONTH_AGGREGATES,
    LANE_MONTHS_CTE,
    DENSITY_EXPR,
    TRIPS_EXPR,
    build_changes_cte,
    round_half_even_sql,
)

_DEFAULT_THRESHOLDS = "20 AS top_n, 10 AS min_density, 0.20 AS max_volatility"

# Computes the index for every run in ``run_cells``, which must provide each run's lane-month
# aggregates and lane selection thresholds.
MULTI_RUN_BASKET_CTE = f"""
volumes AS (
    SELECT run, lane, top_n, min_density, max_volatility, {TRIPS_EXPR} AS trips, {DENSITY_EXPR} AS density,
           row_number() OVER (PARTITION BY run ORDER BY sum(trips) DESC, lane) AS trips_rank
    FROM run_cells GROUP BY run, lane, top_n, min_density, max_volatility
),
heavy AS (
    SELECT run, lane FROM volumes
    WHERE trips_rank <= top_n AND (density >= min_density OR density IS NULL)
),
run_axis AS (
    SELECT run, month_key, row_number() OVER (PARTITION BY run ORDER BY month_key) AS step,
           month_key = max(month_key) OVER (PARTITION BY run) AS is_latest
    FROM run_cells SEMI JOIN heavy USING (run, lane) GROUP BY run, month_key
),
grid AS (
    SELECT run, lane, month_key, is_latest, rate, trips, kg, density,
           ln(rate) - ln(lag(rate) OVER (PARTITION BY run, lane ORDER BY month_key)) AS change
    FROM heavy JOIN run_axis USING (run) LEFT JOIN run_cells USING (run, lane, month_key)
),
selection AS (
    SELECT run, lane, trips, trips_rank, density, volatility,
           CASE WHEN trips_rank > top_n THEN 'outside_top' WHEN density < min_density THEN 'light'
                WHEN volatility > max_volatility THEN 'volatile' ELSE 'kept' END AS status
    FROM volumes
    LEFT JOIN (SELECT run, lane, stddev_samp(change) AS volatility FROM grid GROUP BY ALL)
        USING (run, lane)
),
survivors AS (SELECT run, lane FROM selection WHERE status = 'kept'),
panel AS (
    SELECT *, median(change) OVER (PARTITION BY run, month_key) AS factor,
           change - factor AS residual
    FROM grid SEMI JOIN survivors USING (run, lane)
),
factors AS (
    SELECT run, month_key, step, run_axis.is_latest, count(change) AS lanes, max(factor) AS factor
    FROM run_axis LEFT JOIN panel USING (run, month_key) GROUP BY ALL
),
histories AS (
    SELECT run, lane, month_key, residual,
           if(count(residual) OVER past >= 12, median(residual) OVER past, NULL) AS past_median,
           if(count(residual) OVER past >= greatest(12, count(*) OVER past),
              mad(residual) OVER past, NULL) AS past_mad
    FROM panel SEMI JOIN (SELECT * FROM grid WHERE change IS NOT NULL) USING (run, month_key)
    WINDOW past AS (
        PARTITION BY run, lane ORDER BY month_key ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
),
scores AS (
    SELECT *, 0.6745 * (residual - past_median) / if(past_mad < 0.02, 0.02, past_mad) AS z
    FROM histories
),
snapshots AS (
    SELECT run, lane, month_key, is_latest, {round_half_even_sql("rate", 1)} AS rate,
           {round_half_even_sql("100 * change", 1)} AS change_pct,
           {round_half_even_sql("100 * panel.residual", 1)} AS residual_pct,
           trips, {round_half_even_sql("density", 1)} AS density, {round_half_even_sql("z", 2)} AS z
    FROM panel LEFT JOIN scores USING (run, lane, month_key)
)"""

SINGLE_RUN_CTE = f"run_cells AS (SELECT 0 AS run, {_DEFAULT_THRESHOLDS}, * FROM cells),{MULTI_RUN_BASKET_CTE}"
BASKET_CTE = f"{LANE_MONTHS_CTE},\n{SINGLE_RUN_CTE}"

_VINTAGES_CTE = f"""{LANE_MONTHS_CTE},
vintages AS (SELECT DISTINCT month_key AS run FROM shipments),
run_cells AS (SELECT {_DEFAULT_THRESHOLDS}, * FROM vintages JOIN cells ON month_key <= run),{MULTI_RUN_BASKET_CTE}"""

_NETWORK_CTE = f"""{LANE_MONTHS_CTE},
heavy_cells AS (
    SELECT * FROM cells
    ANTI JOIN (SELECT lane FROM cells GROUP BY lane HAVING {DENSITY_EXPR} < 10) USING (lane)
),{build_changes_cte("heavy_cells")},
network AS (
    SELECT *, median(change) OVER (PARTITION BY month_key) AS factor, change - factor AS residual
    FROM changes
    ANTI JOIN (SELECT lane FROM changes GROUP BY lane HAVING stddev_samp(change) > 0.2) USING (lane)
),
network_scores AS (
    SELECT month_key, lane, residual, median(residual) OVER past AS past_median,
           mad(residual) OVER past AS past_mad,
           0.6745 * (residual - past_median) / greatest(past_mad, 0.02) AS z
    FROM network WHERE residual IS NOT NULL
    WINDOW past AS (
        PARTITION BY lane ORDER BY month_key ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
    QUALIFY count(*) OVER past >= 12
)"""

BUILD_INDEX = f"WITH {BASKET_CTE} SELECT * EXCLUDE (run, is_latest) FROM snapshots WHERE is_latest"

LANE_SELECTION = f"WITH {BASKET_CTE} SELECT * EXCLUDE (run) FROM selection"

INDEX_PANEL = f"WITH {BASKET_CTE} SELECT month_key, lane, rate, change, factor, residual FROM panel"

BASKET_COVERAGE = f"""
WITH {BASKET_CTE}
SELECT month_key, count(*) AS lanes, count(run) AS basket_lanes,
       sum(if(run IS NULL, 0, trips)) / nullif(sum(trips), 0) AS trips_share,
       sum(if(run IS NULL, 0, paid)) / sum(paid) AS paid_share
FROM cells LEFT JOIN survivors USING (lane) GROUP BY month_key"""

FACTOR_INFLUENCE = f"""
WITH {BASKET_CTE}
SELECT month_key, lane, factor, residual, median(change) OVER other_lanes AS factor_without,
       change - factor_without AS residual_without
FROM panel WHERE change IS NOT NULL
WINDOW other_lanes AS (
    PARTITION BY month_key ORDER BY lane
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
)"""

MARKET_FACTOR_SERIES = f"""
WITH {BASKET_CTE}
SELECT month_key, step AS months_available, lanes, factor,
       100 * exp(sum(coalesce(factor, 0)) OVER (ORDER BY month_key)) AS level
FROM factors"""

SHADOW_SCORES = f"""
WITH {BASKET_CTE} SELECT month_key, lane, residual, past_median, past_mad, z FROM scores"""

INDEX_HISTORY_DOCUMENTS = f"""
WITH {BASKET_CTE},
entries AS (
    SELECT month_key,
           list(struct_pack(lane, rate, change_pct, residual_pct, trips, z, density) ORDER BY lane)
               AS entries
    FROM snapshots GROUP BY ALL
)
SELECT printf('%04d-%02d', month_key // 100, month_key % 100) AS month, step AS months_available,
       ARRAY(SELECT lane FROM selection WHERE status = 'light' ORDER BY lane) AS light_lanes,
       ARRAY(SELECT lane FROM selection WHERE status = 'volatile' ORDER BY lane) AS volatile_lanes,
       {round_half_even_sql("100 * factor", 1)} AS factor_pct, coalesce(entries, []) AS lanes
FROM factors LEFT JOIN entries USING (month_key)"""

INDEX_VINTAGES = f"""
WITH {_VINTAGES_CTE} SELECT run AS vintage, * EXCLUDE (run, is_latest) FROM snapshots WHERE is_latest"""

INDEX_REVISIONS = f"""
WITH {_VINTAGES_CTE},
baskets AS (
    SELECT run, coalesce(list(lane ORDER BY lane) FILTER (lane IS NOT NULL), []) AS members
    FROM vintages LEFT JOIN survivors USING (run) GROUP BY run
),
turnover AS (SELECT *, coalesce(lag(members) OVER (ORDER BY run), []) AS former FROM baskets)
SELECT t.run AS month_key,
       list_filter(members, lambda lane: NOT list_contains(former, lane)) AS entered,
       list_filter(former, lambda lane: NOT list_contains(members, lane)) AS exited,
       published.factor AS first_factor, restated.factor AS current_factor
FROM turnover t
LEFT JOIN factors published ON published.run = t.run AND published.month_key = t.run
LEFT JOIN (SELECT * FROM factors WHERE run = (SELECT max(run) FROM vintages)) restated
    ON restated.month_key = t.run"""

GATE_SENSITIVITY = f"""
WITH {LANE_MONTHS_CTE},
gates AS (
    SELECT *, unnest([10, 20]) AS max_volatility_pct
    FROM (SELECT *, unnest([5, 10]) AS min_density
          FROM (SELECT *, unnest([10, 20, 100]) AS top_n FROM unnest([200, 600]) g(min_km)))
),
run_cells AS (
    SELECT gates AS run, top_n, min_density, max_volatility_pct / 100 AS max_volatility,
           month_key, lane, {LANE_MONTH_AGGREGATES}
    FROM gates JOIN lane_rows ON km >= min_km GROUP BY ALL
),{MULTI_RUN_BASKET_CTE}
SELECT unnest(run), month_key, lanes, factor FROM factors WHERE lanes > 0"""

_LANE_PIVOT_COLUMNS = ", ".join(
    f"max(value) FILTER (slot = {n}) AS lane_{n:02d}" for n in range(1, 21)
)

WIDE_PANEL_EXPORT = f"""
WITH {BASKET_CTE}
SELECT measure, month_key, {_LANE_PIVOT_COLUMNS}
FROM (
    SELECT month_key, dense_rank() OVER (ORDER BY lane) AS slot,
           unnest(['rate', 'trips', 'kg']) AS measure, unnest([rate, trips, kg]) AS value
    FROM grid
)
GROUP BY ALL"""

NETWORK_INDEX = f"""
WITH {_NETWORK_CTE} SELECT month_key, lane, trips, rate, change, factor, residual FROM network"""

NETWORK_SCORES = f"WITH {_NETWORK_CTE} SELECT * FROM network_scores"

NETWORK_TOP_MOVERS = f"""
WITH {_NETWORK_CTE},
published AS (
    SELECT month_key, lane, {round_half_even_sql("rate", 1)} AS rate,
           {round_half_even_sql("100 * change", 1)} AS change_pct,
           {round_half_even_sql("100 * residual", 1)} AS residual_pct
    FROM network WHERE change IS NOT NULL
)
SELECT month_key,
       row_number() OVER (PARTITION BY month_key ORDER BY abs(residual_pct) DESC, lane)::INTEGER
           AS position,
       lane, rate, change_pct, residual_pct
FROM published QUALIFY position <= 5"""

ALERT_THRESHOLD_BACKTEST = f"""
WITH {_NETWORK_CTE},
thresholds AS (
    SELECT axis.month_key, quantile_cont(abs(z), 0.99) AS threshold, count(z) AS past_scores
    FROM axis LEFT JOIN network_scores past ON past.month_key < axis.month_key
    WHERE step >= 40 GROUP BY ALL
)
SELECT month_key, lane, residual, z, threshold, past_scores,
       coalesce(abs(z) > threshold, false) AS alert
FROM network_scores JOIN thresholds USING (month_key)"""
