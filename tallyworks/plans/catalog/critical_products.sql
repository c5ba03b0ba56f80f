-- The data products that promise fresh data within four hours.
SELECT * FROM data_products
WHERE sla_hours <= 4
