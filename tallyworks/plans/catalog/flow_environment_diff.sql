-- What a deployment from dev to prod would change, flow by flow and field by field.
WITH flows AS (
    SELECT DISTINCT
        name,
        source,
        target,
        coalesce(schedule, 'daily') AS schedule,
        coalesce(tags, []) AS tags,
        coalesce(environment, 'dev') AS environment
    FROM flow_definitions
    WHERE name IS NOT NULL
),
counts AS (
    SELECT
        name,
        count(*) FILTER (environment = 'dev') AS in_dev,
        count(*) FILTER (environment = 'prod') AS in_prod
    FROM flows
    WHERE environment IN ('dev', 'prod')
    GROUP BY name
),
changes AS (
    SELECT
        name,
        list_filter([
            CASE WHEN dev.source IS DISTINCT FROM prod.source THEN 'source' END,
            CASE WHEN dev.target IS DISTINCT FROM prod.target THEN 'target' END,
            CASE WHEN dev.schedule IS DISTINCT FROM prod.schedule THEN 'schedule' END,
            CASE WHEN dev.tags IS DISTINCT FROM prod.tags THEN 'tags' END
        ], lambda entry: entry IS NOT NULL) AS fields
    FROM counts JOIN flows AS dev USING (name) JOIN flows AS prod USING (name)
    WHERE in_dev = 1 AND in_prod = 1 AND dev.environment = 'dev' AND prod.environment = 'prod'
)
SELECT
    name,
    CASE WHEN in_dev > 1 OR in_prod > 1 THEN 'ambiguous' WHEN in_prod = 0 THEN 'only_dev'
         WHEN in_dev = 0 THEN 'only_prod' WHEN len(fields) = 0 THEN 'equal'
         ELSE 'changed' END AS outcome,
    coalesce(fields, []) AS changed_fields
FROM counts LEFT JOIN changes USING (name)
