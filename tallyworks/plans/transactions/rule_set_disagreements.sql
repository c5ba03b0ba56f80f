-- Every value on which the row or batch rules differ from the base rules, with its count.
-- DuckDB upper-cases one letter to one letter, so the two that expand are replaced first.
WITH numbered AS MATERIALIZED (
    SELECT *, row_number() OVER () AS line FROM raw_transactions
),
base AS (
    SELECT
        line,
        CASE WHEN amount > 3000 THEN 'premium' WHEN amount > 1000 THEN 'standard' ELSE 'basic' END
            AS tier,
        (CASE WHEN tier = 'basic' THEN 0.1
              WHEN tier = 'premium' AND channel = 'online' THEN 0.9
              ELSE 0.5 END)::DOUBLE AS risk_score,
        upper(regexp_replace(channel, '[^A-Za-z]', '', 'g')) AS channel_norm,
        concat_ws('_', customer_id, replace(transaction_date, '-', ''),
            upper(replace(replace(channel[1:3], 'ß', 'ss'), 'ﬁ', 'fi'))) AS row_key
    FROM numbered
    WHERE status = 'completed'
),
by_row AS (
    SELECT
        line,
        CASE WHEN isnan(amount) THEN 'basic' WHEN amount > 3000 THEN 'premium'
             WHEN amount > 1000 THEN 'standard' ELSE 'basic' END AS tier,
        (CASE WHEN tier = 'basic' THEN 0.1
              WHEN tier = 'premium' AND channel = 'online' THEN 0.9
              ELSE 0.5 END)::DOUBLE AS risk_score,
        coalesce(regexp_replace(
            upper(replace(replace(channel, 'ß', 'ss'), 'ﬁ', 'fi')), '[^A-Z]', '', 'g'), 'UNKNOWN')
            AS channel_norm,
        coalesce(customer_id || '_' || replace(transaction_date, '-', '') || '_'
            || coalesce(nullif(upper(replace(replace(channel[1:3], 'ß', 'ss'), 'ﬁ', 'fi')), ''), 'X'),
            'UNKNOWN') AS row_key
    FROM numbered
    WHERE status = 'completed'
),
by_batch AS (
    SELECT
        line,
        CASE WHEN isnan(amount) THEN NULL WHEN amount > 3000 THEN 'premium'
             WHEN amount > 1000 THEN 'standard' WHEN isfinite(amount) THEN 'basic' END AS tier,
        regexp_replace(
            upper(replace(replace(channel, 'ß', 'ss'), 'ﬁ', 'fi')), '[^A-Z]', '', 'g') AS channel_norm
    FROM numbered
    WHERE status = 'completed'
),
pairs (rule_set, field, base_value, other_value) AS (
    SELECT 'row', 'tier', base.tier::VARCHAR, by_row.tier::VARCHAR
    FROM base JOIN by_row USING (line)
    UNION ALL
    SELECT 'row', 'risk_score', base.risk_score::VARCHAR, by_row.risk_score::VARCHAR
    FROM base JOIN by_row USING (line)
    UNION ALL
    SELECT 'row', 'channel_norm', base.channel_norm::VARCHAR, by_row.channel_norm::VARCHAR
    FROM base JOIN by_row USING (line)
    UNION ALL
    SELECT 'row', 'row_key', base.row_key::VARCHAR, by_row.row_key::VARCHAR
    FROM base JOIN by_row USING (line)
    UNION ALL
    SELECT 'batch', 'tier', base.tier::VARCHAR, by_batch.tier::VARCHAR
    FROM base JOIN by_batch USING (line)
    UNION ALL
    SELECT 'batch', 'channel_norm', base.channel_norm::VARCHAR, by_batch.channel_norm::VARCHAR
    FROM base JOIN by_batch USING (line)
)
SELECT *, count(*) AS txns
FROM pairs
WHERE base_value IS DISTINCT FROM other_value
GROUP BY ALL
