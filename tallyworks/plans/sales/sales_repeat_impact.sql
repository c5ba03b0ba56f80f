-- By how much redeliveries and retyped amounts overstate each month's completed sales.
WITH versions AS (
    SELECT
        *,
        CASE WHEN isfinite(amount) THEN round(amount * 100)::HUGEINT ELSE 0 END AS cents,
        row_number() OVER (
            PARTITION BY sale_id
            ORDER BY ingested_at DESC, status NULLS LAST, amount NULLS LAST,
                customer_id NULLS LAST, sale_date NULLS LAST
        ) = 1 AS latest
    FROM customer_sales
)
SELECT
    strftime(sale_date, '%Y-%m') AS month,
    count(*) AS deliveries,
    count(*) FILTER (latest) AS sales,
    sum(cents) / 100 AS delivered_total,
    sum(if(latest, cents, 0)) / 100 AS current_total,
    sum(if(latest, 0, cents)) / 100 AS overstated_by
FROM versions
WHERE status = 'COMPLETED'
GROUP BY month
