-- The batch KPI job: windowed KPI values with the site fields of the inventory.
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
SELECT s.startTime, s.neId, s.neType, s.vendorName, s.granularity, s.kpiName,
       CAST(CASE
           WHEN s.unit = 'simple' THEN CAST(s.num AS DECIMAL(38,3))
           WHEN s.unit = 'rate' AND s.den IS NOT NULL AND s.den <> 0 THEN
               CAST((200000 * COALESCE(s.num, 0) + s.den) // (2 * s.den) AS DECIMAL(38,0)) * 0.001
           ELSE 0
       END AS DECIMAL(38,3)) AS kpiValue,
       s.category, s.unit,
       i.neName, i.neManufacturer, i.neModel, i.operativeState, i.comunityName, i.provinceName,
       i.cityName, i.postalCode, i.locationId, i.latitude, i.longitude
FROM sums s
LEFT JOIN element_inventory i ON s.neId = i.neId
