-- The number of sales, of any status, of each customer not on the VIP list.
SELECT customer_id, count(*) AS txns
FROM customer_sales AS sale
WHERE NOT EXISTS (FROM vip_customers AS vip WHERE vip.customer_id = sale.customer_id)
GROUP BY ALL
