-- 15-minute KPI values per element from counter readings and the catalog.
-- Rates are computed exactly in integers: thousandths = (200000 num + den) // (2 den).
WITH roles AS (
    SELECT kpiName, category, vendor, unit, 'Num' AS operator, counterNum AS code
    FROM kpi_catalog WHERE enabled AND counterNum IS NOT NULL AND counterNum <> ''
    UNION ALL
    SELECT kpiName, category, vendor, unit, 'Den' AS operator, counterDen AS code
    FROM kpi_catalog WHERE enabled AND counterDen IS NOT NULL AND counterDen <> ''
),
sums AS (
    SELECT c.startTime - (c.startTime % 900000) AS startTime,
           c.neId, c.neType, c.vendorName, c.granularity, r.kpiName, r.category, r.unit,
           SUM(CASE WHEN r.operator = 'Num' THEN CAST(c.counterValue AS HUGEINT) END) AS num,
           SUM(CASE WHEN r.operator = 'Den' THEN CAST(c.counterValue AS HUGEINT) END) AS den
    FROM counter_readings c
    JOIN roles r ON c.counterCode = r.code AND c.vendorName = r.vendor
    WHERE c.startTime IS NOT NULL
    GROUP BY ALL
)
SELECT startTime, neId, neType, vendorName, granularity, kpiName,
       CAST(CASE
           WHEN unit = 'simple' THEN CAST(num AS DECIMAL(38,3))
           WHEN unit = 'rate' AND den IS NOT NULL AND den <> 0 THEN
               CAST((200000 * COALESCE(num, 0) + den) // (2 * den) AS DECIMAL(38,0)) * 0.001
           ELSE 0
       END AS DECIMAL(38,3)) AS kpiValue,
       category, unit
FROM sums
