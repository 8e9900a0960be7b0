-- Documents of two categories in two cities on 2026-03-03.
SELECT docId, startTimeTS, neId, kpiName, kpiValue, category, cityName, locationId
FROM kpi_documents
WHERE kpiValue IS NOT NULL
  AND category IN ('Accessibility', 'Mobility') AND cityName IN ('Albarossa', 'Valdelumbre')
  AND startTimeTS BETWEEN TIMESTAMPTZ '2026-03-03 00:00:00+00' AND TIMESTAMPTZ '2026-03-03 23:59:59.999999+00'
