-- Completed revenue per normalised channel and month.
WITH months AS (
    SELECT
        upper(regexp_replace(channel, '[^A-Za-z]', '', 'g')) AS channel_norm,
        transaction_date[1:7] AS month,
        count(*) AS txns,
        sum(round(amount * 100)::HUGEINT) AS cents
    FROM raw_transactions
    WHERE status = 'completed'
        AND isfinite(amount)
        AND coalesce(regexp_full_match(transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            AND try_cast(transaction_date AS DATE) >= DATE '0001-01-01', false)
    GROUP BY ALL
),
paired AS (
    SELECT *, lag(cents) OVER (PARTITION BY channel_norm ORDER BY month) AS prior FROM months
)
SELECT
    channel_norm,
    month,
    txns,
    cents / 100 AS revenue,
    (sign(cents - prior) * sign(prior)
        * ((20000 * abs(cents - prior) + abs(prior)) // (2 * abs(nullif(prior, 0))))) / 100
        AS pct_change,
    sum(cents) OVER (PARTITION BY channel_norm ORDER BY month) / 100 AS running_revenue
FROM paired
