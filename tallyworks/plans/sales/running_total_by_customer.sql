-- Every completed sale with its customer's running total.
SELECT
    sale_id,
    customer_id,
    sale_date,
    amount,
    sum(CASE WHEN isfinite(amount) THEN round(amount * 100)::HUGEINT END) OVER (
        PARTITION BY customer_id
        ORDER BY sale_date NULLS FIRST, sale_id, amount NULLS FIRST
        ROWS UNBOUNDED PRECEDING
    ) / 100 AS running_total
FROM customer_sales
WHERE status = 'COMPLETED'
