-- Summary statistics per series; quartiles by linear interpolation.
SELECT neId, kpiName, COUNT(kpiValue) AS count, AVG(kpiValue) AS mean, STDDEV_SAMP(kpiValue) AS std,
       MIN(kpiValue) AS min, quantile_cont(kpiValue, 0.25) AS q25, quantile_cont(kpiValue, 0.5) AS q50,
       quantile_cont(kpiValue, 0.75) AS q75, MAX(kpiValue) AS max
FROM kpi_history GROUP BY neId, kpiName
