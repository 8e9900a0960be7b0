-- Ten cities by average downlink volume, then one 'Other' row for the rest.
WITH docs AS (
    SELECT cityName, kpiValue FROM kpi_documents
    WHERE kpiValue IS NOT NULL AND kpiName = 'DL_PDCP_VOLUME' AND cityName IS NOT NULL AND startTimeTS BETWEEN TIMESTAMPTZ '2026-03-02 00:00:00+00' AND TIMESTAMPTZ '2026-03-08 23:59:59.999999+00'
),
g AS (
    SELECT cityName, SUM(kpiValue) AS s, COUNT(*) AS n, AVG(kpiValue) AS a FROM docs GROUP BY cityName
),
r AS (
    SELECT *, ROW_NUMBER() OVER (ORDER BY a DESC, cityName ASC) AS rk FROM g
)
SELECT CAST(rk AS INTEGER) AS rank, cityName AS label, CAST(a AS DOUBLE) AS kpi_average, n AS documents
FROM r WHERE rk <= 10
UNION ALL
SELECT 11, 'Other', CAST(SUM(s) / SUM(n) AS DOUBLE), SUM(n)
FROM r WHERE rk > 10 HAVING COUNT(*) > 0
