-- All contracts, stored as an accepted and a quarantined table and read back with reasons.
WITH checked AS (
    SELECT
        *,
        list_filter([
            CASE WHEN name IS NULL THEN 'name required' END,
            CASE WHEN owner IS NULL THEN 'owner required' END,
            CASE WHEN sla_hours IS NULL THEN 'sla_hours required' END,
            CASE WHEN sla_hours <= 0 THEN 'sla_hours must be above 0' END,
            CASE WHEN "columns" IS NULL THEN 'columns required' END
        ], lambda entry: entry IS NOT NULL) AS errors
    FROM data_contracts
)
SELECT * EXCLUDE (errors), len(errors) = 0 AS accepted, errors
FROM checked
