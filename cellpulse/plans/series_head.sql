-- First floor(0.05 n) rows of every series.
WITH o AS (
    SELECT neId, kpiName, startTime, kpiValue,
           CAST(ROW_NUMBER() OVER (PARTITION BY neId, kpiName ORDER BY startTime, kpiValue NULLS LAST) AS INTEGER) AS position,
           COUNT(*) OVER (PARTITION BY neId, kpiName) AS n
    FROM kpi_history
)
SELECT neId, kpiName, position, startTime, kpiValue FROM o WHERE position <= n // 20
