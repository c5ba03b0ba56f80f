-- All sales, stored in a VIP and a regular table and read back.
SELECT
    *,
    CASE WHEN EXISTS (FROM vip_customers AS vip WHERE vip.customer_id = sale.customer_id)
        THEN 'vip' ELSE 'regular' END AS segment
FROM customer_sales AS sale
