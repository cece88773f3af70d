"""DuckDB SQL for the models that have a closed-form solution."""

from lanegauge.plans.inputs_sql import LANE_MONTHS_CTE, CHANGES_CTE

_FACTOR_CHANGES_CTE = f"""{CHANGES_CTE},
moves AS (
    SELECT month_key, lane, change, median(change) OVER (PARTITION BY month_key) AS factor
    FROM changes WHERE change IS NOT NULL
)"""

MARKET_BETAS = f"""
WITH {_FACTOR_CHANGES_CTE},
lines AS (
    SELECT lane, regr_intercept(change, factor) AS alpha, regr_slope(change, factor) AS beta
    FROM moves GROUP BY lane HAVING max(factor) - min(factor) >= 1e-9
)
SELECT lane, count(*) AS months, alpha, beta,
       sqrt(sum((change - alpha - beta * factor) ** 2) / (count(*) - 2)) AS residual_sd
FROM moves LEFT JOIN lines USING (lane) GROUP BY lane, alpha, beta HAVING count(*) >= 12"""

LANE_TRENDS = f"""
WITH {LANE_MONTHS_CTE},
points AS (
    SELECT lane, month_key // 100 * 12 + month_key % 100 AS t, ln(rate) AS y
    FROM cells WHERE rate IS NOT NULL QUALIFY count(*) OVER (PARTITION BY lane) >= 12
),
slopes AS (
    SELECT lane, median((b.y - a.y) / (b.t - a.t)) AS slope, max(b.t) AS last_t
    FROM points a JOIN points b USING (lane) WHERE a.t < b.t GROUP BY lane
)
SELECT lane, count(*) AS months, exp(12 * slope) AS annual_growth,
       exp(median(y + slope * (last_t - t))) AS trend_rate
FROM points JOIN slopes USING (lane) GROUP BY lane, slope"""

_RESIDUALS_CTE = f"""{_FACTOR_CHANGES_CTE},
residuals AS (
    SELECT origin_name, dest_name, month_key, change - factor AS r
    FROM moves JOIN (SELECT DISTINCT lane, origin_name, dest_name FROM lane_rows) USING (lane)
)"""

ORIGIN_COMOVEMENT = f"""
WITH {_RESIDUALS_CTE}
SELECT origin_name, a.dest_name AS dest_a, b.dest_name AS dest_b, count(*) AS months,
       if(least(max(a.r) - min(a.r), max(b.r) - min(b.r)) < 1e-9, NULL, corr(a.r, b.r))
           AS correlation
FROM residuals a JOIN residuals b USING (origin_name, month_key)
WHERE a.dest_name < b.dest_name GROUP BY ALL HAVING count(*) >= 12"""

ORIGIN_COHESION = f"""
WITH {_RESIDUALS_CTE},
rests AS (
    SELECT origin_name, a.dest_name, month_key, a.r, avg(b.r) AS rest
    FROM residuals a JOIN residuals b USING (origin_name, month_key)
    WHERE a.dest_name <> b.dest_name GROUP BY ALL
)
SELECT origin_name, dest_name, count(*) AS months,
       if(least(max(r) - min(r), max(rest) - min(rest)) < 1e-9, NULL, corr(r, rest)) AS correlation
FROM rests GROUP BY ALL HAVING count(*) >= 12"""
