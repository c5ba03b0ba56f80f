-- The tier summary under the Python batch rules, which give no score.
-- DuckDB upper-cases one letter to one letter, so the two that expand are replaced first.
WITH enriched AS (
    SELECT
        CASE WHEN isnan(amount) THEN NULL WHEN amount > 3000 THEN 'premium'
             WHEN amount > 1000 THEN 'standard' WHEN isfinite(amount) THEN 'basic' END AS tier,
        regexp_replace(
            upper(replace(replace(channel, 'ß', 'ss'), 'ﬁ', 'fi')), '[^A-Z]', '', 'g') AS channel_norm
    FROM raw_transactions
    WHERE status = 'completed'
)
SELECT
    tier,
    count(*) AS txns,
    count(DISTINCT channel_norm) AS channels
FROM enriched
GROUP BY tier
