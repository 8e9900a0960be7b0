-- Distinct labelled site positions among the week's documents.
SELECT DISTINCT locationId, latitude, longitude
FROM kpi_documents
WHERE kpiValue IS NOT NULL AND startTimeTS BETWEEN TIMESTAMPTZ '2026-03-02 00:00:00+00' AND TIMESTAMPTZ '2026-03-08 23:59:59.999999+00'
  AND locationId IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
