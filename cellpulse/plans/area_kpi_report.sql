-- Daily KPIs of the network and its areas, from the counters of each whole area.
WITH roles AS (
    SELECT kpiName, category, vendor, unit, 'Num' AS operator, counterNum AS code FROM kpi_catalog WHERE enabled
    UNION ALL
    SELECT kpiName, category, vendor, unit, 'Den', counterDen FROM kpi_catalog WHERE enabled
),
sums AS (
    SELECT level,
           CASE WHEN depth > 0 THEN i.comunityName END AS comunityName,
           CASE WHEN depth > 1 THEN i.provinceName END AS provinceName,
           CASE WHEN depth > 2 THEN i.cityName END AS cityName,
           startTime - startTime % 86400000 AS day, granularity, kpiName, category, unit,
           COUNT(DISTINCT c.neId) AS elements,
           SUM(CASE WHEN operator = 'Num' THEN CAST(counterValue AS HUGEINT) END) AS num,
           SUM(CASE WHEN operator = 'Den' THEN CAST(counterValue AS HUGEINT) END) AS den
    FROM counter_readings c
    JOIN roles r ON c.counterCode = r.code AND c.vendorName = r.vendor AND r.code <> ''
    LEFT JOIN element_inventory i ON c.neId = i.neId
    CROSS JOIN (VALUES ('network', 0), ('community', 1), ('province', 2), ('city', 3)) AS levels(level, depth)
    GROUP BY ALL
)
SELECT * EXCLUDE (num, den),
       CAST(CASE
           WHEN unit = 'simple' THEN CAST(num AS DECIMAL(38,3))
           WHEN unit = 'rate' AND den <> 0 THEN
               CAST((200000 * COALESCE(num, 0) + den) // (2 * den) AS DECIMAL(38,0)) * 0.001
           ELSE 0
       END AS DECIMAL(38,3)) AS kpiValue
FROM sums
