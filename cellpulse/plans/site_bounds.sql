-- Bounding box of the week's site positions.
SELECT MIN(CAST(latitude AS DOUBLE)) AS min_lat, MAX(CAST(latitude AS DOUBLE)) AS max_lat,
       MIN(CAST(longitude AS DOUBLE)) AS min_lon, MAX(CAST(longitude AS DOUBLE)) AS max_lon
FROM kpi_documents
WHERE kpiValue IS NOT NULL AND startTimeTS BETWEEN TIMESTAMPTZ '2026-03-02 00:00:00+00' AND TIMESTAMPTZ '2026-03-08 23:59:59.999999+00'
  AND locationId IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
