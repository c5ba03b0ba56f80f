-- The wave in which each production table can be refreshed, or that it is blocked.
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
stuck AS (
    SELECT DISTINCT target AS table_name
    FROM reach
    WHERE source IN (SELECT source FROM reach WHERE source = target)
),
walks (table_name, steps) AS (
    SELECT source, 0 FROM links WHERE source NOT IN (SELECT target FROM links)
    UNION
    SELECT target, steps + 1
    FROM walks JOIN links ON source = table_name
    WHERE target NOT IN (FROM stuck)
)
SELECT table_name, max(steps) AS wave, false AS blocked FROM walks GROUP BY table_name
UNION ALL
SELECT table_name, NULL, true FROM stuck
