-- Publish the catalogue's six datasets and count what went in and came out.
WITH flows AS (
    SELECT DISTINCT
        name,
        source,
        target,
        coalesce(schedule, 'daily') AS schedule,
        coalesce(tags, []) AS tags,
        coalesce(environment, 'dev') AS environment
    FROM flow_definitions
),
connections AS (
    SELECT DISTINCT host, port, coalesce(timeout, 30) FROM connection_configs
),
loads AS (
    SELECT DISTINCT
        source_table, target_table, coalesce(batch_size, 10000), coalesce(mode, 'append')
    FROM load_configs
),
contracts AS (
    SELECT name IS NOT NULL AND owner IS NOT NULL AND sla_hours > 0 AND "columns" IS NOT NULL
        AS accepted
    FROM data_contracts
)
SELECT
    'critical_products' AS dataset,
    (SELECT count(*) FROM data_products) AS rows_read,
    count(*) AS rows_written
FROM data_products
WHERE sla_hours <= 4
UNION ALL
SELECT
    'flows' AS dataset,
    (SELECT count(*) FROM flow_definitions) AS rows_read,
    count(*) AS rows_written
FROM flows
UNION ALL
SELECT
    'connections' AS dataset,
    (SELECT count(*) FROM connection_configs) AS rows_read,
    count(*) AS rows_written
FROM connections
UNION ALL
SELECT
    'loads' AS dataset,
    (SELECT count(*) FROM load_configs) AS rows_read,
    count(*) AS rows_written
FROM loads
UNION ALL
SELECT
    'contracts_accepted' AS dataset,
    (SELECT count(*) FROM data_contracts) AS rows_read,
    count(*) AS rows_written
FROM contracts
WHERE accepted
UNION ALL
SELECT
    'contracts_quarantined' AS dataset,
    (SELECT count(*) FROM data_contracts) AS rows_read,
    count(*) AS rows_written
FROM contracts
WHERE accepted IS NOT TRUE
