-- Average RRC setup success rate of the week, revisions included.
SELECT CAST(AVG(kpiValue) AS DOUBLE) AS kpi_average, COUNT(*) AS documents
FROM kpi_documents
WHERE kpiValue IS NOT NULL AND kpiName = 'RRC_SETUP_SR' AND startTimeTS BETWEEN TIMESTAMPTZ '2026-03-02 00:00:00+00' AND TIMESTAMPTZ '2026-03-08 23:59:59.999999+00'
