-- One row per enabled catalog KPI and counter role (numerator or denominator).
SELECT kpiId, kpiName, category, vendor, unit, 'Num' AS operator, counterNum AS counterCode
FROM kpi_catalog
WHERE enabled AND counterNum IS NOT NULL AND counterNum <> ''
UNION ALL
SELECT kpiId, kpiName, category, vendor, unit, 'Den' AS operator, counterDen AS counterCode
FROM kpi_catalog
WHERE enabled AND counterDen IS NOT NULL AND counterDen <> ''
