-- Average downlink volume per zoom-6 Web-Mercator tile inside the map box.
WITH docs AS (
    SELECT kpiValue, CAST(latitude AS DOUBLE) AS lat, CAST(longitude AS DOUBLE) AS lon
    FROM kpi_documents
    WHERE kpiValue IS NOT NULL AND kpiName = 'DL_PDCP_VOLUME' AND startTimeTS BETWEEN TIMESTAMPTZ '2026-03-02 00:00:00+00' AND TIMESTAMPTZ '2026-03-08 23:59:59.999999+00'
      AND CAST(latitude AS DOUBLE) BETWEEN 36 AND 44 AND CAST(longitude AS DOUBLE) BETWEEN -10 AND 4
)
SELECT CAST(floor((lon + 180) / 360 * 64) AS BIGINT) AS tile_x,
       CAST(floor((1 - asinh(tan(lat * (pi() / 180))) / pi()) / 2 * 64) AS BIGINT) AS tile_y,
       COUNT(*) AS documents, CAST(AVG(kpiValue) AS DOUBLE) AS kpi_average,
       AVG(lat) AS centroid_lat, AVG(lon) AS centroid_lon
FROM docs GROUP BY ALL
