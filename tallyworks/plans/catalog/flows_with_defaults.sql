-- Every flow with its defaults filled in and its target fully qualified.
SELECT
    name,
    source,
    target,
    coalesce(schedule, 'daily') AS schedule,
    coalesce(tags, []) AS tags,
    coalesce(environment, 'dev') AS environment,
    'catalog.' || target AS full_target
FROM flow_definitions
