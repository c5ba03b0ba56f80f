-- Each customer's rank per month and how far it moved.
WITH months AS (
    SELECT
        strftime(sale_date, '%Y-%m') AS month,
        customer_id,
        sum(CASE WHEN isfinite(amount) THEN round(amount * 100)::HUGEINT END) AS cents
    FROM customer_sales
    WHERE status = 'COMPLETED' AND customer_id IS NOT NULL AND sale_date IS NOT NULL
    GROUP BY ALL
),
placed AS (
    SELECT *, rank() OVER (PARTITION BY month ORDER BY cents DESC NULLS LAST) AS rank FROM months
)
SELECT
    month,
    customer_id,
    cents / 100 AS total,
    rank,
    lag(rank) OVER (PARTITION BY customer_id ORDER BY month) AS prev_rank,
    prev_rank - rank AS places_gained
FROM placed
