-- Store the six sales reports and give the size and control total of each.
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
customers AS (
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
),
numbered AS (
    SELECT
        *,
        row_number() OVER (
            ORDER BY customer_id NULLS FIRST, sale_date NULLS FIRST, sale_id, amount NULLS FIRST
        ) AS place
    FROM customer_sales
    WHERE status = 'COMPLETED'
),
counts AS (
    SELECT customer_id, count(*) AS txns FROM customer_sales GROUP BY ALL
),
lines AS (
    SELECT 'top_sales_days' AS report, customer_id, cents
    FROM days
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY cents DESC NULLS LAST) <= 5
    UNION ALL
    SELECT
        'running_total_first20',
        customer_id,
        sum(CASE WHEN isfinite(amount) THEN round(amount * 100)::HUGEINT END)
            OVER (PARTITION BY customer_id ORDER BY place)
    FROM numbered
    QUALIFY place <= 20
    UNION ALL
    SELECT 'customer_total_ranks', customer_id, cents FROM customers
    UNION ALL
    SELECT 'active_customers', customer_id, round(avg_amount * 100)::HUGEINT
    FROM customers
    WHERE total_txns > 3 AND avg_amount > 100
    UNION ALL
    SELECT 'vip_customer_txns', customer_id, txns * 100
    FROM counts SEMI JOIN vip_customers USING (customer_id)
    UNION ALL
    SELECT 'non_vip_customer_txns', customer_id, txns * 100
    FROM counts ANTI JOIN vip_customers USING (customer_id)
),
reports AS (
    SELECT unnest([
        'top_sales_days', 'running_total_first20', 'customer_total_ranks', 'active_customers',
        'vip_customer_txns', 'non_vip_customer_txns'
    ]) AS report
)
SELECT
    reports.report,
    count(lines.report) AS row_count,
    count(DISTINCT customer_id) AS customers,
    coalesce(sum(cents), 0) / 100 AS control_total
FROM reports LEFT JOIN lines ON lines.report = reports.report
GROUP BY ALL
