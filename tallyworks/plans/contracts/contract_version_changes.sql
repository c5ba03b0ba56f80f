-- What each accepted contract version changed, and whether that breaks its consumers.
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
accepted AS (
    SELECT
        document_id,
        ingested_at,
        body ->> '$.name' AS name,
        sla AS sla_hours,
        list_sort(list_distinct([
            json_extract_string(item, '$')
            FOR item IN json_extract(body, '$.columns[*]') IF json_type(item) = 'VARCHAR'
        ])) AS names
    FROM fields
    WHERE name_type = 'VARCHAR' AND owner_type = 'VARCHAR' AND sla > 0 AND columns_type = 'ARRAY'
),
paired AS (
    SELECT
        *,
        row_number() OVER history AS version,
        lag(sla_hours) OVER history AS prev_sla_hours,
        coalesce(lag(names) OVER history, names) AS prev_names
    FROM accepted
    WINDOW history AS (PARTITION BY name ORDER BY ingested_at, document_id)
)
SELECT
    document_id,
    name,
    version,
    sla_hours,
    prev_sla_hours,
    [entry FOR entry IN names IF NOT list_contains(prev_names, entry)] AS added,
    [entry FOR entry IN prev_names IF NOT list_contains(names, entry)] AS removed,
    len(removed) > 0 OR coalesce(sla_hours > prev_sla_hours, false) AS breaking
FROM paired
