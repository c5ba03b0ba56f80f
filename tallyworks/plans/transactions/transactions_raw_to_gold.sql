-- Monthly revenue by tier and channel, by way of a stored, validated silver table.
WITH latest AS (
    FROM raw_transactions
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id
        ORDER BY ingested_at DESC, status NULLS LAST, amount NULLS LAST, customer_id NULLS LAST,
            transaction_date NULLS LAST, channel NULLS LAST
    ) = 1
),
silver AS (
    FROM latest
    WHERE customer_id IS NOT NULL
        AND isfinite(amount)
        AND coalesce(regexp_full_match(transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            AND try_cast(transaction_date AS DATE) >= DATE '0001-01-01', false)
)
SELECT
    transaction_date[1:7] AS month,
    CASE WHEN amount > 3000 THEN 'premium' WHEN amount > 1000 THEN 'standard' ELSE 'basic' END
        AS tier,
    upper(regexp_replace(channel, '[^A-Za-z]', '', 'g')) AS channel_norm,
    count(*) AS txns,
    count(DISTINCT customer_id) AS customers,
    sum(round(amount * 100)::HUGEINT) / 100 AS revenue
FROM silver
WHERE upper(trim(status, ' ')) = 'COMPLETED'
GROUP BY ALL
