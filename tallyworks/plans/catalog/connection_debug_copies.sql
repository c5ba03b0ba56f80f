-- Every connection setting beside a copy that points at the local machine.
WITH variants AS (
    SELECT 'original' AS variant, host, port, coalesce(timeout, 30) AS timeout
    FROM connection_configs
    UNION ALL
    SELECT 'debug', 'localhost', port, 999 FROM connection_configs
)
SELECT *, host || ':' || port AS address
FROM variants
