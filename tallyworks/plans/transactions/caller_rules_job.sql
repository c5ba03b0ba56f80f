-- How completed transactions move from the base tiers to those of the exposure rules.
WITH graded AS (
    SELECT
        CASE WHEN amount > 3000 THEN 'premium' WHEN amount > 1000 THEN 'standard' ELSE 'basic' END
            AS base_tier,
        CASE WHEN isfinite(amount) THEN if(amount > 1500, 'high', 'low') END AS tier,
        CASE WHEN isfinite(amount) THEN abs(amount) END AS risk_score,
        coalesce(customer_id::VARCHAR, 'UNKNOWN') || '_' || transaction_id AS row_key
    FROM raw_transactions
    WHERE status = 'completed'
),
moves AS (
    SELECT
        base_tier,
        tier,
        count(*) AS txns,
        avg(risk_score) AS avg_risk_score,
        count(DISTINCT row_key) AS row_keys,
        min(row_key) AS first_key
    FROM graded
    GROUP BY ALL
)
SELECT unnest(['row', 'batch']) AS rule_set, * FROM moves
