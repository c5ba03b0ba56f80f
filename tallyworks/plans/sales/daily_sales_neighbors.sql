-- Each customer's daily totals beside those of the previous and next active day.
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
    lag(cents) OVER timeline / 100 AS prev_day_total,
    lead(cents) OVER timeline / 100 AS next_day_total,
    (lead(sale_day) OVER timeline - sale_day)::INTEGER AS days_to_next
FROM days
WINDOW timeline AS (PARTITION BY customer_id ORDER BY sale_day NULLS FIRST)
