-- The observed failure rate behind each tier and rule-based risk score.
WITH latest AS (
    FROM raw_transactions
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id
        ORDER BY ingested_at DESC, status NULLS LAST, amount NULLS LAST, customer_id NULLS LAST,
            transaction_date NULLS LAST, channel NULLS LAST
    ) = 1
),
scored AS (
    SELECT
        status,
        CASE WHEN amount > 3000 THEN 'premium' WHEN amount > 1000 THEN 'standard' ELSE 'basic' END
            AS tier,
        (CASE WHEN tier = 'basic' THEN 0.1
              WHEN tier = 'premium' AND channel = 'online' THEN 0.9
              ELSE 0.5 END)::DOUBLE AS risk_score
    FROM latest
    WHERE status IN ('completed', 'failed')
)
SELECT
    tier,
    risk_score,
    count(*) AS txns,
    count(*) FILTER (status = 'failed') AS failed,
    failed / txns AS failure_rate
FROM scored
GROUP BY tier, risk_score
