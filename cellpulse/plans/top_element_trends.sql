-- 15-minute RRC setup trends of the ten elements with the best average, plus 'Other'.
WITH docs AS (
    SELECT neId, kpiValue, startTimeTS FROM kpi_documents
    WHERE kpiValue IS NOT NULL AND kpiName = 'RRC_SETUP_SR' AND neId IS NOT NULL AND startTimeTS BETWEEN TIMESTAMPTZ '2026-03-02 00:00:00+00' AND TIMESTAMPTZ '2026-03-08 23:59:59.999999+00'
),
g AS (SELECT neId, AVG(kpiValue) AS a FROM docs GROUP BY neId),
top AS (SELECT neId FROM g ORDER BY a DESC, neId ASC LIMIT 10),
lab AS (
    SELECT CASE WHEN t.neId IS NOT NULL THEN d.neId ELSE 'Other' END AS label, d.kpiValue,
           TIMESTAMPTZ '2026-03-02 00:00:00+00'
             + to_minutes(CAST(15 * floor(epoch(d.startTimeTS - TIMESTAMPTZ '2026-03-02 00:00:00+00') / 900) AS BIGINT)) AS bucket
    FROM docs d LEFT JOIN top t ON d.neId = t.neId
),
agg AS (SELECT label, bucket, AVG(kpiValue) AS a FROM lab GROUP BY label, bucket),
spine AS (
    SELECT l.label, TIMESTAMPTZ '2026-03-02 00:00:00+00' + to_minutes(15 * i) AS bucket
    FROM (SELECT DISTINCT label FROM lab) l, range(672) t(i)
)
SELECT s.label, s.bucket, CAST(a.a AS DOUBLE) AS kpi_average
FROM spine s LEFT JOIN agg a ON s.label = a.label AND s.bucket = a.bucket
