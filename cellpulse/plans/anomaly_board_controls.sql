-- Anomaly board options: each control narrowed by the selections before it.
WITH docs AS (SELECT * FROM anomaly_documents WHERE kpiValue IS NOT NULL AND startTimeTS BETWEEN TIMESTAMPTZ '2026-03-02 00:00:00+00' AND TIMESTAMPTZ '2026-03-08 23:59:59.999999+00'),
opts AS (
    SELECT 'category' AS control, category AS value FROM docs
    UNION ALL SELECT 'kpiName', kpiName FROM docs
    UNION ALL SELECT 'neId', neId FROM docs WHERE kpiName = 'CALL_DROP_RATE'
    UNION ALL SELECT 'cityName', cityName FROM docs WHERE kpiName = 'CALL_DROP_RATE'
)
SELECT control, value, COUNT(*) AS documents FROM opts WHERE value IS NOT NULL GROUP BY control, value
