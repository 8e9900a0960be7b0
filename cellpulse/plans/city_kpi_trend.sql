-- 15-minute call drop rate of one city; empty quarter hours stay empty.
WITH docs AS (
    SELECT kpiValue,
           TIMESTAMPTZ '2026-03-02 00:00:00+00'
             + to_minutes(CAST(15 * floor(epoch(startTimeTS - TIMESTAMPTZ '2026-03-02 00:00:00+00') / 900) AS BIGINT)) AS bucket
    FROM kpi_documents
    WHERE kpiValue IS NOT NULL AND kpiName = 'CALL_DROP_RATE' AND cityName = 'Albarossa' AND startTimeTS BETWEEN TIMESTAMPTZ '2026-03-02 00:00:00+00' AND TIMESTAMPTZ '2026-03-08 23:59:59.999999+00'
),
agg AS (SELECT bucket, AVG(kpiValue) AS a, COUNT(*) AS n FROM docs GROUP BY bucket),
spine AS (SELECT TIMESTAMPTZ '2026-03-02 00:00:00+00' + to_minutes(15 * i) AS bucket FROM range(672) t(i))
SELECT s.bucket, CAST(a.a AS DOUBLE) AS kpi_average, COALESCE(a.n, 0) AS documents
FROM spine s LEFT JOIN agg a ON s.bucket = a.bucket
