-- Decoding the encoded KPI documents gives back every stored field.
SELECT docId, startTime, neId, neType, vendorName, granularity, kpiName, kpiValue, category, unit,
       neName, neManufacturer, neModel, operativeState, comunityName, provinceName, cityName,
       postalCode, locationId, latitude, longitude
FROM kpi_documents
