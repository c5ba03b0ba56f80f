-- One verdict on the sales table, naming the columns that hold nulls.
WITH checked AS (
    SELECT
        count(*) AS row_count,
        list_filter([
            CASE WHEN bool_or(customer_id IS NULL) THEN 'nulls in customer_id' END,
            CASE WHEN bool_or(amount IS NULL) THEN 'nulls in amount' END,
            CASE WHEN bool_or(sale_date IS NULL) THEN 'nulls in sale_date' END,
            CASE WHEN bool_or(status IS NULL) THEN 'nulls in status' END
        ], lambda entry: entry IS NOT NULL) AS errors
    FROM customer_sales
)
SELECT len(errors) = 0 AS passed, errors, len(errors)::INTEGER AS error_count, row_count
FROM checked
