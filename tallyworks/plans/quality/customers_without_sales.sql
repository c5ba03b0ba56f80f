-- Customers who appear in the transactions but never in the sales.
SELECT customer_id, count(*) AS row_count, count(DISTINCT transaction_id) AS transactions
FROM raw_transactions ANTI JOIN customer_sales USING (customer_id)
GROUP BY customer_id
