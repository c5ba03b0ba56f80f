-- The first twenty completed sales, by customer and date, with their running totals.
WITH numbered AS (
    SELECT
        *,
        row_number() OVER (
            ORDER BY customer_id NULLS FIRST, sale_date NULLS FIRST, sale_id, amount NULLS FIRST
        ) AS place
    FROM customer_sales
    WHERE status = 'COMPLETED'
)
SELECT
    customer_id,
    sale_date,
    amount,
    sum(CASE WHEN isfinite(amount) THEN round(amount * 100)::HUGEINT END)
        OVER (PARTITION BY customer_id ORDER BY place) / 100 AS running_total
FROM numbered
QUALIFY place <= 20
