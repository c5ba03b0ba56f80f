-- Customers with over three completed sales that average over 100.
WITH customers AS (
    SELECT
        customer_id,
        count(*) AS total_txns,
        count(DISTINCT sale_date) AS active_days,
        count(*) FILTER (isfinite(amount)) AS priced,
        sum(CASE WHEN isfinite(amount) THEN round(amount * 100)::HUGEINT END) AS cents,
        (sign(cents) * ((2 * abs(cents) + priced) // (2 * nullif(priced, 0)))) / 100 AS avg_amount
    FROM customer_sales
    WHERE status = 'COMPLETED'
    GROUP BY customer_id
)
SELECT customer_id, active_days, total_txns, avg_amount
FROM customers
WHERE total_txns > 3 AND avg_amount > 100
