-- Each customer's sales count and VIP mark after sales have arrived in several batches.
SELECT
    customer_id,
    EXISTS (FROM vip_customers AS vip WHERE vip.customer_id = sale.customer_id) AS is_vip,
    count(*) AS txns,
    max(sale_date) AS last_sale_date
FROM customer_sales AS sale
GROUP BY customer_id
