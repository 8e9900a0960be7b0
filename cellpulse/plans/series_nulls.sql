-- NULL profile per series; nulls / rows rounded half-even to 4 decimals, exactly in integers.
WITH c AS (
    SELECT neId, kpiName, COUNT(*) AS rows, COUNT(*) - COUNT(kpiValue) AS nulls
    FROM kpi_history GROUP BY neId, kpiName
),
r AS (SELECT *, (nulls * 10000) // rows AS q, (nulls * 10000) % rows AS rem FROM c)
SELECT neId, kpiName, rows, nulls,
       (q + CASE WHEN 2 * rem > rows THEN 1 WHEN 2 * rem = rows AND q % 2 = 1 THEN 1 ELSE 0 END) / 100.0 AS null_pct
FROM r
