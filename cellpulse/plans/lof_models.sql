-- LOF per series (20 neighbours within 20 value ranks, ties by the smaller value), threshold at the 95th percentile.
WITH o AS (
    SELECT neId, kpiName, startTime, kpiValue,
           CAST(ROW_NUMBER() OVER (PARTITION BY neId, kpiName ORDER BY startTime, kpiValue NULLS LAST) AS INTEGER) AS position,
           COUNT(*) OVER (PARTITION BY neId, kpiName) AS n
    FROM kpi_history
),
nb AS (
    SELECT *,
           last_value(CASE WHEN kpiValue IS NOT NULL THEN startTime END IGNORE NULLS) OVER wb AS t0,
           last_value(kpiValue IGNORE NULLS) OVER wb AS v0,
           first_value(CASE WHEN kpiValue IS NOT NULL THEN startTime END IGNORE NULLS) OVER wa AS t1,
           first_value(kpiValue IGNORE NULLS) OVER wa AS v1,
           (3 * n + 9) // 10 AS holdout
    FROM o
    WINDOW wb AS (PARTITION BY neId, kpiName ORDER BY position ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
           wa AS (PARTITION BY neId, kpiName ORDER BY position ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
),
prep AS (
    SELECT neId, kpiName, position, startTime,
           CASE WHEN position <= n - holdout THEN 'train'
                WHEN position <= n - holdout + (holdout - (holdout + 1) // 2) THEN 'validation'
                ELSE 'test' END AS split,
           CASE WHEN kpiValue IS NOT NULL THEN kpiValue
                WHEN v0 IS NULL THEN NULL
                WHEN v1 IS NULL OR t1 = t0 THEN v0
                ELSE v0 + (v1 - v0) * (CAST(startTime AS DOUBLE) - t0) / (CAST(t1 AS DOUBLE) - t0) END AS kpiValue
    FROM nb
),
train AS (
    SELECT neId, kpiName, position, kpiValue AS value FROM prep WHERE split = 'train' AND kpiValue IS NOT NULL
),
t AS (
    SELECT *, COUNT(*) OVER (PARTITION BY neId, kpiName) AS n,
           ROW_NUMBER() OVER (PARTITION BY neId, kpiName ORDER BY value, position) AS rk
    FROM train
),
t2 AS (SELECT *, LEAST(20, n - 1) AS k FROM t WHERE n >= 2),
cand AS (
    SELECT a.neId, a.kpiName, a.rk, a.k, b.rk AS ork, abs(a.value - b.value) AS d, b.value AS ov
    FROM t2 a JOIN t2 b ON a.neId = b.neId AND a.kpiName = b.kpiName
     AND b.rk BETWEEN a.rk - 20 AND a.rk + 20 AND b.rk <> a.rk
),
nbr AS (
    SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY neId, kpiName, rk ORDER BY d, ov, ork) AS j FROM cand)
    WHERE j <= k
),
kd AS (SELECT neId, kpiName, rk, MAX(d) AS kdist FROM nbr GROUP BY ALL),
lr AS (
    SELECT nbr.neId, nbr.kpiName, nbr.rk, 1.0 / (AVG(GREATEST(kd.kdist, nbr.d)) + 1e-10) AS lrd
    FROM nbr JOIN kd ON nbr.neId = kd.neId AND nbr.kpiName = kd.kpiName AND nbr.ork = kd.rk
    GROUP BY ALL
),
lf AS (
    SELECT nbr.neId, nbr.kpiName, nbr.rk, ROUND(AVG(l2.lrd) / ANY_VALUE(l1.lrd), 9) AS lof
    FROM nbr
    JOIN lr l2 ON nbr.neId = l2.neId AND nbr.kpiName = l2.kpiName AND nbr.ork = l2.rk
    JOIN lr l1 ON nbr.neId = l1.neId AND nbr.kpiName = l1.kpiName AND nbr.rk = l1.rk
    GROUP BY nbr.neId, nbr.kpiName, nbr.rk
),
models AS (
    SELECT t2.neId, t2.kpiName, ANY_VALUE(t2.k) AS k, COUNT(*) AS train_values,
           quantile_cont(lf.lof, 0.95) AS threshold
    FROM t2 JOIN lf ON t2.neId = lf.neId AND t2.kpiName = lf.kpiName AND t2.rk = lf.rk
    GROUP BY t2.neId, t2.kpiName
)
SELECT m.neId, m.kpiName, CAST(m.k AS INTEGER) AS k, m.train_values, m.threshold,
       (SELECT COUNT(*) FROM lf WHERE lf.neId = m.neId AND lf.kpiName = m.kpiName AND lf.lof > m.threshold) AS flagged_train
FROM models m
