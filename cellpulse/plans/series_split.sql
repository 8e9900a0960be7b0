-- Time-ordered split: holdout = ceil(0.3 n), test = ceil(holdout / 2), in integers.
WITH o AS (
    SELECT neId, kpiName, startTime,
           CAST(ROW_NUMBER() OVER (PARTITION BY neId, kpiName ORDER BY startTime, kpiValue NULLS LAST) AS INTEGER) AS position,
           COUNT(*) OVER (PARTITION BY neId, kpiName) AS n
    FROM kpi_history
),
s AS (SELECT *, (3 * n + 9) // 10 AS holdout FROM o)
SELECT neId, kpiName, position, startTime,
       CASE WHEN position <= n - holdout THEN 'train'
            WHEN position <= n - holdout + (holdout - (holdout + 1) // 2) THEN 'validation'
            ELSE 'test' END AS split
FROM s
