-- Linear fill in time between the nearest values before and after; last value after the end.
WITH o AS (
    SELECT neId, kpiName, startTime, kpiValue,
           CAST(ROW_NUMBER() OVER (PARTITION BY neId, kpiName ORDER BY startTime, kpiValue NULLS LAST) AS INTEGER) AS position
    FROM kpi_history
),
n AS (
    SELECT *,
           last_value(CASE WHEN kpiValue IS NOT NULL THEN startTime END IGNORE NULLS) OVER wb AS t0,
           last_value(kpiValue IGNORE NULLS) OVER wb AS v0,
           first_value(CASE WHEN kpiValue IS NOT NULL THEN startTime END IGNORE NULLS) OVER wa AS t1,
           first_value(kpiValue IGNORE NULLS) OVER wa AS v1
    FROM o
    WINDOW wb AS (PARTITION BY neId, kpiName ORDER BY position ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
           wa AS (PARTITION BY neId, kpiName ORDER BY position ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
)
SELECT neId, kpiName, position, startTime,
       CASE WHEN kpiValue IS NOT NULL THEN kpiValue
            WHEN v0 IS NULL THEN NULL
            WHEN v1 IS NULL OR t1 = t0 THEN v0
            ELSE v0 + (v1 - v0) * (CAST(startTime AS DOUBLE) - t0) / (CAST(t1 AS DOUBLE) - t0) END AS kpiValue
FROM n
