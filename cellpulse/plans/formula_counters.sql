-- Readings that each counter of a formula finds, exactly or nearly.
WITH codes AS (
    SELECT kpiId, 'Num' AS operator, kpiName, vendor, enabled, counterNum AS counterCode FROM kpi_catalog
    UNION ALL
    SELECT kpiId, 'Den', kpiName, vendor, enabled, counterDen FROM kpi_catalog
)
SELECT k.*, COUNT(*) FILTER (exact) AS matched, COUNT(DISTINCT neId) FILTER (exact) AS elements,
       COUNT(*) FILTER (NOT exact) AS near
FROM codes k LEFT JOIN (SELECT neId, counterCode AS code, vendorName FROM counter_readings) c
  ON LOWER(TRIM(k.counterCode, ' ')) = LOWER(TRIM(code, ' ')) AND LOWER(TRIM(vendor, ' ')) = LOWER(TRIM(vendorName, ' ')),
LATERAL (SELECT k.counterCode = code AND vendor = vendorName AS exact)
WHERE k.counterCode <> ''
GROUP BY ALL
