-- Every submitted document, accepted with its values or quarantined with its reasons.
WITH objects AS (
    SELECT
        document_id,
        ingested_at,
        CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{') THEN payload END AS body
    FROM contract_documents
),
fields AS (
    SELECT
        *,
        nullif(json_type(body, '$.name'), 'NULL') AS name_type,
        nullif(json_type(body, '$.owner'), 'NULL') AS owner_type,
        nullif(json_type(body, '$.sla_hours'), 'NULL') AS sla_type,
        nullif(json_type(body, '$.columns'), 'NULL') AS columns_type,
        CASE WHEN sla_type IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                OR regexp_full_match(body ->> '$.sla_hours', '[+-]?[0-9]+')
            THEN try_cast(body ->> '$.sla_hours' AS DOUBLE) END AS sla_number,
        CASE WHEN sla_number = floor(sla_number) THEN try_cast(sla_number AS INTEGER) END AS sla
    FROM objects
),
checked AS (
    SELECT
        *,
        CASE WHEN body IS NULL THEN ['corrupt'] ELSE list_filter([
            CASE WHEN name_type IS NULL THEN 'name required' END,
            CASE WHEN name_type <> 'VARCHAR' THEN 'name wrong type' END,
            CASE WHEN owner_type IS NULL THEN 'owner required' END,
            CASE WHEN owner_type <> 'VARCHAR' THEN 'owner wrong type' END,
            CASE WHEN sla_type IS NULL THEN 'sla_hours required' END,
            CASE WHEN sla_type IS NOT NULL AND sla IS NULL THEN 'sla_hours wrong type' END,
            CASE WHEN sla <= 0 THEN 'sla_hours must be above 0' END,
            CASE WHEN columns_type IS NULL THEN 'columns required' END,
            CASE WHEN columns_type <> 'ARRAY' THEN 'columns wrong type' END
        ], lambda entry: entry IS NOT NULL) END AS errors
    FROM fields
)
SELECT
    document_id,
    len(errors) = 0 AS accepted,
    errors,
    CASE WHEN accepted THEN body ->> '$.name' END AS name,
    CASE WHEN accepted THEN body ->> '$.owner' END AS owner,
    CASE WHEN accepted THEN sla END AS sla_hours,
    CASE WHEN accepted THEN json_array_length(body, '$.columns')::INTEGER END AS column_count
FROM checked
