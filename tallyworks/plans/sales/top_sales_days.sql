-- Each customer's five best sales days and their change against the previous active day.
WITH days AS (
    SELECT
        customer_id,
        sale_date AS sale_day,
        count(*) AS txn_count,
        sum(CASE WHEN isfinite(amount) THEN round(amount * 100)::HUGEINT END) AS cents
    FROM customer_sales
    WHERE status = 'COMPLETED'
    GROUP BY ALL
),
best AS (
    SELECT *, lag(cents) OVER (PARTITION BY customer_id ORDER BY sale_day NULLS FIRST) AS prior
    FROM days
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY cents DESC NULLS LAST, sale_day NULLS FIRST
    ) <= 5
)
SELECT
    customer_id,
    sale_day,
    cents / 100 AS daily_total,
    prior / 100 AS prev_day_total,
    (sign(cents - prior) * sign(prior)
        * ((20000 * abs(cents - prior) + abs(prior)) // (2 * abs(nullif(prior, 0))))) / 100
        AS pct_change
FROM best
