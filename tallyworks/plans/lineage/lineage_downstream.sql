-- Impact analysis: everything that depends on each table in production.
WITH RECURSIVE links AS (
    SELECT DISTINCT source, target
    FROM flow_definitions
    WHERE environment = 'prod' AND source <> target
),
reach (source, target, hops) USING KEY (source, target) AS (
    SELECT source, target, 1 FROM links
    UNION ALL
    SELECT DISTINCT reach.source, links.target, reach.hops + 1
    FROM reach JOIN links ON links.source = reach.target
    WHERE reach.source <> links.target AND NOT EXISTS (
        FROM recurring.reach AS known
        WHERE known.source = reach.source AND known.target = links.target
    )
)
SELECT source AS upstream_table, target AS downstream_table, hops
FROM reach
