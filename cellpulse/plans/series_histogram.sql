-- 30 equal-width bins per series with values; bin i holds e_i <= v < e_(i+1), the last bin also max.
WITH b AS (
    SELECT neId, kpiName, MIN(kpiValue) AS lo, MAX(kpiValue) AS hi
    FROM kpi_history WHERE kpiValue IS NOT NULL GROUP BY neId, kpiName
),
e AS (
    SELECT neId, kpiName, lo, hi, CAST(i AS INTEGER) AS bin,
           CASE WHEN lo = hi THEN lo - 0.5 + i / 30.0 ELSE lo + i * (hi - lo) / 30.0::DOUBLE END AS lower,
           CASE WHEN lo = hi THEN lo - 0.5 + (i + 1) / 30.0
                WHEN i = 29 THEN hi ELSE lo + (i + 1) * (hi - lo) / 30.0::DOUBLE END AS upper
    FROM b, range(30) t(i)
)
SELECT e.neId, e.kpiName, e.bin, e.lower, e.upper,
       (SELECT COUNT(*) FROM kpi_history h
        WHERE h.neId = e.neId AND h.kpiName = e.kpiName AND h.kpiValue IS NOT NULL
          AND CASE WHEN e.lo = e.hi THEN e.bin = 15
                   ELSE h.kpiValue >= e.lower AND (h.kpiValue < e.upper OR (e.bin = 29 AND h.kpiValue <= e.upper)) END
       ) AS count
FROM e
