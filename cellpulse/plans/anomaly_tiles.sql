-- Anomaly board tiles for the call drop rate.
SELECT MIN(kpiValue) AS min_kpi, CAST(AVG(kpiValue) AS DOUBLE) AS kpi_average, MAX(kpiValue) AS max_kpi,
       COUNT(*) AS samples, COUNT(*) FILTER (WHERE anomaly) AS anomalies,
       CAST(CASE WHEN COUNT(*) FILTER (WHERE anomaly) < 5 THEN 1
                 WHEN COUNT(*) FILTER (WHERE anomaly) < 10 THEN 2 ELSE 3 END AS INTEGER) AS band
FROM anomaly_documents
WHERE kpiValue IS NOT NULL AND kpiName = 'CALL_DROP_RATE' AND startTimeTS BETWEEN TIMESTAMPTZ '2026-03-02 00:00:00+00' AND TIMESTAMPTZ '2026-03-08 23:59:59.999999+00'
