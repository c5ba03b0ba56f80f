-- Completed sales on every calendar day, quiet ones too, with change and running total.
WITH dated AS (
    FROM customer_sales WHERE status = 'COMPLETED' AND sale_date IS NOT NULL
),
calendar AS (
    SELECT unnest(generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY))::DATE AS sale_day
    FROM dated
),
days AS (
    SELECT
        sale_day,
        count(sale_id) AS txn_count,
        count(DISTINCT customer_id) AS customers,
        coalesce(sum(CASE WHEN isfinite(amount) THEN round(amount * 100)::HUGEINT END), 0) AS cents
    FROM calendar LEFT JOIN dated ON sale_date = sale_day
    GROUP BY sale_day
),
paired AS (
    SELECT *, lag(cents) OVER (ORDER BY sale_day) AS prior FROM days
)
SELECT
    sale_day,
    txn_count,
    customers,
    cents / 100 AS daily_total,
    (sign(cents - prior) * sign(prior)
        * ((20000 * abs(cents - prior) + abs(prior)) // (2 * abs(nullif(prior, 0))))) / 100
        AS pct_change,
    sum(cents) OVER (ORDER BY sale_day) / 100 AS running_total
FROM paired
