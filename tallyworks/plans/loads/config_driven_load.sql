-- Every load request after two runs: appended targets double and overwritten ones do not.
WITH requests AS (
    SELECT DISTINCT
        source_table,
        target_table,
        coalesce(batch_size, 10000) AS batch_size,
        coalesce(mode, 'append') AS mode
    FROM load_configs
),
sources AS (
    SELECT 'customer_sales' AS source_table, count(*) AS source_rows FROM customer_sales
    UNION ALL
    SELECT 'engineers', count(*) FROM engineers
    UNION ALL
    SELECT 'vip_customers', count(*) FROM vip_customers
),
vetted AS (
    SELECT
        *,
        CASE WHEN source_rows IS NULL THEN 'bad_source'
             WHEN regexp_full_match(target_table, '[a-z0-9_]+\.[a-z0-9_]+') IS NOT TRUE
                THEN 'bad_target'
             WHEN batch_size < 1 THEN 'bad_batch_size'
             WHEN mode NOT IN ('append', 'overwrite') THEN 'bad_mode' END AS fault
    FROM requests LEFT JOIN sources USING (source_table)
),
targets AS (
    SELECT target_table, count(*) AS claims FROM vetted WHERE fault IS NULL GROUP BY ALL
)
SELECT
    source_table,
    target_table,
    batch_size,
    mode,
    coalesce(fault, CASE WHEN claims > 1 THEN 'conflict' ELSE 'loaded' END) AS outcome,
    CASE WHEN outcome = 'loaded' THEN source_rows * if(mode = 'append', 2, 1) END AS target_rows
FROM vetted LEFT JOIN targets USING (target_table)
