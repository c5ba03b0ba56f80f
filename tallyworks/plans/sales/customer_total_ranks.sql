-- Every customer's completed total with its row number, rank and dense rank.
WITH customers AS (
    SELECT customer_id, sum(CASE WHEN isfinite(amount) THEN round(amount * 100)::HUGEINT END) AS cents
    FROM customer_sales
    WHERE status = 'COMPLETED'
    GROUP BY ALL
)
SELECT
    customer_id,
    cents / 100 AS total,
    row_number() OVER (ORDER BY cents DESC NULLS LAST, customer_id NULLS FIRST) AS row_num,
    rank() OVER by_total AS rank,
    dense_rank() OVER by_total AS dense_rank
FROM customers
WINDOW by_total AS (ORDER BY cents DESC NULLS LAST)
