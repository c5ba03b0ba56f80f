-- The latest accepted version of each contract after documents arrived in several batches.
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
)
SELECT
    body ->> '$.name' AS name,
    document_id,
    body ->> '$.owner' AS owner,
    sla AS sla_hours,
    json_array_length(body, '$.columns')::INTEGER AS column_count,
    count(*) OVER (PARTITION BY name) AS versions
FROM fields
WHERE name_type = 'VARCHAR' AND owner_type = 'VARCHAR' AND sla > 0 AND columns_type = 'ARRAY'
QUALIFY row_number() OVER (PARTITION BY name ORDER BY ingested_at DESC, document_id DESC) = 1
