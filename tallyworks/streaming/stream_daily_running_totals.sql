-- Each customer's daily and running totals after sales have arrived in several batches.
WITH days AS (
    SELECT
        customer_id,
        sale_date AS sale_day,
        count(*) AS txn_count,
        sum(CASE WHEN isfinite(amount) THEN round(amount * 100)::HUGEINT END) AS cents
    FROM customer_sales
    WHERE status = 'COMPLETED'
    GROUP BY ALL
)
SELECT
    customer_id,
    sale_day,
    txn_count,
    cents / 100 AS daily_total,
    sum(cents) OVER (PARTITION BY customer_id ORDER BY sale_day NULLS FIRST) / 100 AS running_total
FROM days
