-- Counter messages decoded field by field: a field is kept only when its JSON
-- type matches the record type; a payload that is not one JSON object gives NULLs.
WITH m AS (
    SELECT partitionId, msgOffset,
           CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
                THEN decode(value) END AS j
    FROM counter_messages
),
f AS (
    SELECT partitionId, msgOffset,
           CASE WHEN json_type(j, '$.neId') = 'VARCHAR' THEN json_extract_string(j, '$.neId') END AS neId,
           CASE WHEN json_type(j, '$.neType') = 'VARCHAR' THEN json_extract_string(j, '$.neType') END AS neType,
           CASE WHEN json_type(j, '$.counterCode') = 'VARCHAR' THEN json_extract_string(j, '$.counterCode') END AS counterCode,
           CASE WHEN json_type(j, '$.counterValue') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(json_extract_string(j, '$.counterValue') AS BIGINT) END AS counterValue,
           CASE WHEN json_type(j, '$.vendorName') = 'VARCHAR' THEN json_extract_string(j, '$.vendorName') END AS vendorName,
           CASE WHEN json_type(j, '$.granularity') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(json_extract_string(j, '$.granularity') AS INTEGER) END AS granularity,
           CASE WHEN json_type(j, '$.startTime') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(json_extract_string(j, '$.startTime') AS BIGINT) END AS startTime
    FROM m
)
SELECT *, to_timestamp(floor(startTime / 1000)) AS eventTime FROM f
