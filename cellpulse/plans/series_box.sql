-- Box-plot statistics per series with values.
WITH q AS (
    SELECT neId, kpiName, quantile_cont(kpiValue, 0.25) AS q1, quantile_cont(kpiValue, 0.5) AS median,
           quantile_cont(kpiValue, 0.75) AS q3
    FROM kpi_history WHERE kpiValue IS NOT NULL GROUP BY neId, kpiName
),
w AS (
    SELECT q.*, q3 - q1 AS iqr,
           (SELECT MIN(kpiValue) FROM kpi_history h WHERE h.neId = q.neId AND h.kpiName = q.kpiName
              AND h.kpiValue >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_whisker,
           (SELECT MAX(kpiValue) FROM kpi_history h WHERE h.neId = q.neId AND h.kpiName = q.kpiName
              AND h.kpiValue <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker
    FROM q
)
SELECT w.*, (SELECT COUNT(*) FROM kpi_history h WHERE h.neId = w.neId AND h.kpiName = w.kpiName
               AND (h.kpiValue < w.lower_whisker OR h.kpiValue > w.upper_whisker)) AS outliers
FROM w
