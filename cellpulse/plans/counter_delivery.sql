-- Reported, missing and repeated readings of every element and UTC day.
WITH days AS (SELECT DISTINCT startTime - startTime % 86400000 AS day FROM counter_readings),
elements AS (SELECT neId FROM counter_readings UNION SELECT neId FROM element_inventory),
delivered AS (
    SELECT neId, startTime - startTime % 86400000 AS day,
           COUNT(*) AS readings,
           COUNT(DISTINCT {'a': neType, 'b': counterCode, 'c': counterValue, 'd': vendorName,
                           'e': granularity, 'f': startTime}) AS different,
           COUNT(DISTINCT startTime // 900000) AS periods,
           MAX(receivedAt) AS last_received
    FROM counter_readings GROUP BY ALL
)
SELECT neId, day, neId IN (SELECT neId FROM element_inventory) AS in_inventory,
       COALESCE(readings, 0) AS readings, COALESCE(readings - different, 0) AS repeats,
       COALESCE(periods, 0) AS periods, 96 - COALESCE(periods, 0) AS missing, last_received
FROM elements CROSS JOIN days LEFT JOIN delivered USING (neId, day)
