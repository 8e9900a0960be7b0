-- Flagged anomaly documents of the week, newest first, 100 to a page.
SELECT ROW_NUMBER() OVER newest AS position, (ROW_NUMBER() OVER newest + 99) // 100 AS page,
       docId, startTimeTS, neId, kpiName, kpiValue, category, cityName
FROM anomaly_documents
WHERE anomaly AND kpiValue IS NOT NULL AND startTimeTS BETWEEN TIMESTAMPTZ '2026-03-02 00:00:00+00' AND TIMESTAMPTZ '2026-03-08 23:59:59.999999+00'
WINDOW newest AS (ORDER BY startTimeTS DESC, docId)
