"""DuckDB SQL equivalents of the forecast queries that have a closed-form solution."""

from joulecast.queries.features_sql import STACKED_TARGETS
from joulecast.queries.sql_fragments import ERROR_METRICS_SQL

BASELINES = f"""
SELECT *, row_number() OVER series - 1 AS n_previous, lag(y) OVER series AS last_value,
    avg(y) OVER (series ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING) AS rolling_mean,
    avg(y) FILTER (split <> 'test') OVER (PARTITION BY src_node, dst_node, target) AS fit_mean
FROM ({STACKED_TARGETS}) WHERE y IS NOT NULL
WINDOW series AS (PARTITION BY src_node, dst_node, target ORDER BY window_start_ts)"""

BASELINE_PREDICTIONS = f"""
SELECT * FROM ({BASELINES}) UNPIVOT (p FOR model IN (last_value, rolling_mean, fit_mean))
WHERE split = 'test'"""

BASELINE_ERRORS = f"""
SELECT model, target, src_node, dst_node, count(*) AS n_test, {ERROR_METRICS_SQL}
FROM ({BASELINE_PREDICTIONS}) GROUP BY ALL"""

AR1_FITS = f"""
WITH rows AS ({BASELINES}),
lines AS (
    SELECT src_node, dst_node, target, count(*) + 1 AS n_fit,
        max(last_value) - min(last_value) > 1e-9 AS varies,
        if(varies, regr_slope(y, last_value), 0) AS slope,
        if(varies, regr_intercept(y, last_value), avg(y)) AS intercept
    FROM rows WHERE split <> 'test' AND n_previous > 0 GROUP BY src_node, dst_node, target)
SELECT src_node, dst_node, target, n_fit, count(*) AS n_test, slope, intercept, {ERROR_METRICS_SQL}
FROM (
    SELECT *, intercept + slope * last_value AS p
    FROM rows JOIN lines USING (src_node, dst_node, target) WHERE split = 'test' AND n_fit >= 3)
GROUP BY ALL"""

ARIMA_TEST_STEPS = f"""
SELECT src_node, dst_node, target, window_start_ts, n_previous - n_fit + 1 AS step, y
FROM ({BASELINES}) JOIN ({AR1_FITS}) USING (src_node, dst_node, target) WHERE split = 'test'"""

BACKTEST_FOLDS = f"""
WITH series AS (
    SELECT src_node, dst_node, list(y ORDER BY window_start_ts) AS ys,
        list(window_start_ts ORDER BY window_start_ts) AS starts, unnest([1, 2, 3, 4]) AS fold
    FROM ({BASELINES}) WHERE target = 'sum_energy_Wh' GROUP BY src_node, dst_node),
folds AS (SELECT *, len(ys) * fold // 5 AS n_fit FROM series WHERE len(ys) >= 60)
SELECT src_node, dst_node, fold, starts[n_fit] AS origin_ts, n_fit,
    sqrt(list_avg([(y - ys[n_fit]) ^ 2 FOR y IN ys[n_fit + 1 : n_fit + 12]])) AS naive_rmse
FROM folds"""
