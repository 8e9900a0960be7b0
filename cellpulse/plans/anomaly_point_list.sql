-- Flagged anomaly documents of the week.
SELECT docId, startTimeTS, neId, kpiName, kpiValue, category, cityName
FROM anomaly_documents
WHERE anomaly AND kpiValue IS NOT NULL AND startTimeTS BETWEEN TIMESTAMPTZ '2026-03-02 00:00:00+00' AND TIMESTAMPTZ '2026-03-08 23:59:59.999999+00'
