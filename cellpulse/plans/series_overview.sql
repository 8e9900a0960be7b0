-- Every series with its rows, non-NULL values and short label.
SELECT neId, kpiName, lower(substr(neId, 1, 3)) || '_' || lower(kpiName) AS label,
       COUNT(*) AS rows, COUNT(kpiValue) AS "values"
FROM kpi_history GROUP BY neId, kpiName
