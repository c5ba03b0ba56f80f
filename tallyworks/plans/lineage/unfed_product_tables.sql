-- The tables that data products promise but no production flow fills.
WITH listed AS (
    SELECT unnest(list_distinct(tables)) AS table_name, sla_hours FROM data_products
)
SELECT
    table_name,
    count(*) AS products,
    min(sla_hours) AS sla_hours,
    coalesce(min(sla_hours) <= 4, false) AS critical
FROM listed
WHERE table_name IS NOT NULL
    AND NOT EXISTS (
        FROM flow_definitions
        WHERE environment = 'prod' AND target = table_name AND source <> target
    )
GROUP BY table_name
