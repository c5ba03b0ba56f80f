-- A new target after two default loads of the sales, which append: every row is there twice.
SELECT * FROM customer_sales
UNION ALL
SELECT * FROM customer_sales
