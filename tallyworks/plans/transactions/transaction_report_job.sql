-- Store the transactions under all three rule sets and set their tier summaries together.
-- DuckDB upper-cases one letter to one letter, so the two that expand are replaced first.
WITH enriched AS (
    SELECT
        'base' AS rule_set,
        CASE WHEN amount > 3000 THEN 'premium' WHEN amount > 1000 THEN 'standard' ELSE 'basic' END
            AS tier,
        (CASE WHEN tier = 'basic' THEN 0.1
              WHEN tier = 'premium' AND channel = 'online' THEN 0.9
              ELSE 0.5 END)::DOUBLE AS risk_score,
        upper(regexp_replace(channel, '[^A-Za-z]', '', 'g')) AS channel_norm,
        concat_ws('_', customer_id, replace(transaction_date, '-', ''),
            upper(replace(replace(channel[1:3], 'ß', 'ss'), 'ﬁ', 'fi'))) AS row_key
    FROM raw_transactions
    WHERE status = 'completed'
    UNION ALL BY NAME
    SELECT
        'row' AS rule_set,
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
    FROM raw_transactions
    WHERE status = 'completed'
    UNION ALL BY NAME
    SELECT
        'batch' AS rule_set,
        CASE WHEN isnan(amount) THEN NULL WHEN amount > 3000 THEN 'premium'
             WHEN amount > 1000 THEN 'standard' WHEN isfinite(amount) THEN 'basic' END AS tier,
        regexp_replace(
            upper(replace(replace(channel, 'ß', 'ss'), 'ﬁ', 'fi')), '[^A-Z]', '', 'g') AS channel_norm
    FROM raw_transactions
    WHERE status = 'completed'
)
SELECT
    rule_set,
    tier,
    count(*) AS txns,
    count(DISTINCT channel_norm) AS channels,
    favg(risk_score) AS avg_risk_score,
    CASE WHEN rule_set <> 'batch' THEN count(DISTINCT row_key) END AS row_keys
FROM enriched
GROUP BY rule_set, tier
