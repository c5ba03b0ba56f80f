-- The SLA that each table must meet for the products downstream of it.
WITH RECURSIVE links AS (
    SELECT DISTINCT source, target
    FROM flow_definitions
    WHERE environment = 'prod' AND source <> target
),
reach AS (
    SELECT source, target FROM links
    UNION
    SELECT reach.source, links.target FROM reach JOIN links ON links.source = reach.target
),
mentions AS (
    SELECT unnest(tables) AS table_name, sla_hours FROM data_products
    UNION ALL
    SELECT unnest([source, target]), NULL FROM links
),
own AS (
    SELECT table_name, min(sla_hours) AS hours
    FROM mentions
    WHERE table_name IS NOT NULL
    GROUP BY ALL
)
SELECT
    own.table_name,
    own.hours AS own_sla_hours,
    least(own.hours, min(fed.hours)) AS inherited_sla_hours,
    coalesce(inherited_sla_hours <= 4, false) AS critical
FROM own
LEFT JOIN reach ON reach.source = own.table_name
LEFT JOIN own AS fed ON fed.table_name = reach.target
GROUP BY own.table_name, own.hours
