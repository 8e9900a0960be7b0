-- Hot-cell downlink volume per quarter hour, with anomaly markers of all documents.
WITH b AS (
    SELECT *, TIMESTAMPTZ '2026-03-02 00:00:00+00'
             + to_minutes(CAST(15 * floor(epoch(startTimeTS - TIMESTAMPTZ '2026-03-02 00:00:00+00') / 900) AS BIGINT)) AS bucket
    FROM anomaly_documents WHERE startTimeTS BETWEEN TIMESTAMPTZ '2026-03-02 00:00:00+00' AND TIMESTAMPTZ '2026-03-08 23:59:59.999999+00'
),
line AS (
    SELECT bucket, AVG(kpiValue) AS a FROM b
    WHERE kpiValue IS NOT NULL AND kpiName = 'DL_PDCP_VOLUME' AND neId = 'ALB00000_01'
    GROUP BY bucket
),
marks AS (SELECT bucket, COUNT(*) AS n FROM b WHERE anomaly GROUP BY bucket),
spine AS (SELECT TIMESTAMPTZ '2026-03-02 00:00:00+00' + to_minutes(15 * i) AS bucket FROM range(672) t(i))
SELECT s.bucket, CAST(l.a AS DOUBLE) AS kpi_average, COALESCE(m.n, 0) AS anomalies
FROM spine s LEFT JOIN line l ON s.bucket = l.bucket LEFT JOIN marks m ON s.bucket = m.bucket
