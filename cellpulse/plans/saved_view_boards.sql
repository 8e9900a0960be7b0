-- Overall average and ten best cities for every saved view.
WITH seen AS (
    SELECT viewId, d.cityName, kpiValue
    FROM board_views v JOIN kpi_documents d
      ON kpiValue IS NOT NULL
     AND (fromTime IS NULL OR startTimeTS >= fromTime) AND (toTime IS NULL OR startTimeTS <= toTime)
     AND (COALESCE(LEN(categories), 0) = 0 OR LIST_CONTAINS(categories, category))
     AND (COALESCE(LEN(kpiNames), 0) = 0 OR LIST_CONTAINS(kpiNames, kpiName))
     AND (COALESCE(LEN(cityNames), 0) = 0 OR LIST_CONTAINS(cityNames, cityName))
     AND (COALESCE(LEN(locationIds), 0) = 0 OR LIST_CONTAINS(locationIds, locationId))
     AND (COALESCE(LEN(neIds), 0) = 0 OR LIST_CONTAINS(neIds, neId))
),
cities AS (
    SELECT viewId, cityName, SUM(kpiValue) AS total, COUNT(*) AS n,
           ROW_NUMBER() OVER (PARTITION BY viewId ORDER BY SUM(kpiValue)::DOUBLE / COUNT(*) DESC, cityName) AS place
    FROM seen WHERE cityName IS NOT NULL GROUP BY viewId, cityName
)
SELECT viewId, 0 AS rank, 'All' AS label, SUM(kpiValue)::DOUBLE / NULLIF(COUNT(kpiValue), 0) AS kpi_average,
       COUNT(kpiValue) AS documents
FROM board_views LEFT JOIN seen USING (viewId) GROUP BY viewId
UNION ALL
SELECT viewId, LEAST(place, 11), CASE WHEN place <= 10 THEN cityName ELSE 'Other' END, SUM(total)::DOUBLE / SUM(n), SUM(n)
FROM cities GROUP BY ALL
