-- Latest revision of every KPI key: greatest indexedAt, then greatest docId.
SELECT * EXCLUDE (rn) FROM (
    SELECT *, ROW_NUMBER() OVER (
        PARTITION BY startTime, neId, neType, vendorName, granularity, kpiName, category, unit
        ORDER BY indexedAt DESC, docId DESC) AS rn
    FROM kpi_documents
) WHERE rn = 1
