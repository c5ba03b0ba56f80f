-- The groups of production tables that feed one another in a circle.
WITH RECURSIVE links AS (
    SELECT DISTINCT source, target
    FROM flow_definitions
    WHERE environment = 'prod' AND source <> target
),
reach AS (
    SELECT source, target FROM links
    UNION
    SELECT reach.source, links.target FROM reach JOIN links ON links.source = reach.target
)
SELECT there.source AS table_name, min(there.target) AS group_name, count(*) AS group_size
FROM reach AS there JOIN reach AS back ON back.source = there.target AND back.target = there.source
GROUP BY ALL
