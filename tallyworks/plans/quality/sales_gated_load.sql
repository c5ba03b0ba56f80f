-- Each arrival day of sales with its verdict and the rows published or held back.
WITH checked AS (
    SELECT
        ingested_at::DATE AS ingest_day,
        count(*) AS row_count,
        list_filter([
            CASE WHEN count(customer_id) * 20 < count(*) * 19 THEN 'nulls in customer_id' END,
            CASE WHEN count(amount) * 20 < count(*) * 19 THEN 'nulls in amount' END,
            CASE WHEN count(sale_date) * 20 < count(*) * 19 THEN 'nulls in sale_date' END
        ], lambda entry: entry IS NOT NULL) AS errors
    FROM customer_sales
    GROUP BY ingest_day
)
SELECT
    ingest_day,
    len(errors) = 0 AS passed,
    errors,
    row_count,
    CASE WHEN passed THEN row_count ELSE 0 END AS published_rows,
    row_count - published_rows AS held_rows
FROM checked
