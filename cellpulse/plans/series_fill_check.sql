-- A NULL survives filling when no value precedes it in (startTime, value NULLS LAST) order.
WITH o AS (
    SELECT neId, kpiName, kpiValue,
           COUNT(kpiValue) OVER (PARTITION BY neId, kpiName ORDER BY startTime, kpiValue NULLS LAST
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS seen
    FROM kpi_history
)
SELECT neId, kpiName, bool_or(kpiValue IS NULL AND seen = 0) AS has_nulls FROM o GROUP BY neId, kpiName
