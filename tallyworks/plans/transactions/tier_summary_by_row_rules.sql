-- The tier summary under the Python row rules.
-- DuckDB upper-cases one letter to one letter, so the two that expand are replaced first.
WITH enriched AS (
    SELECT
        CASE WHEN isnan(amount) THEN 'basic' WHEN amount > 3000 THEN 'premium'
             WHEN amount > 1000 THEN 'standard' ELSE 'basic' END AS tier,
        (CASE WHEN tier = 'basic' THEN 0.1
              WHEN tier = 'premium' AND channel = 'online' THEN 0.9
              ELSE 0.5 END)::DOUBLE AS risk_score,
        coalesce(regexp_replace(
            upper(replace(replace(channel, 'ß', 'ss'), 'ﬁ', 'fi')), '[^A-Z]', '', 'g'), 'UNKNOWN')
            AS channel_norm
    FROM raw_transactions
    WHERE status = 'completed'
)
SELECT
    tier,
    favg(risk_score) AS avg_risk_score,
    count(*) AS txns,
    count(DISTINCT channel_norm) AS channels
FROM enriched
GROUP BY tier
