-- How the transaction and sales feeds measure up to each contract filed on them.
WITH feeds AS (
    SELECT
        'raw_transactions' AS name,
        count(*) AS row_count,
        MAP {
            'transaction_id': count(transaction_id),
            'customer_id': count(customer_id),
            'amount': count(amount),
            'status': count(status),
            'transaction_date': count(transaction_date),
            'channel': count(channel),
            'ingested_at': count(ingested_at)
        } AS filled
    FROM raw_transactions
    UNION ALL
    SELECT
        'customer_sales' AS name,
        count(*) AS row_count,
        MAP {
            'sale_id': count(sale_id),
            'customer_id': count(customer_id),
            'amount': count(amount),
            'sale_date': count(sale_date),
            'status': count(status),
            'ingested_at': count(ingested_at)
        } AS filled
    FROM customer_sales
),
checked AS (
    SELECT
        *,
        [
            CASE WHEN filled[entry] IS NULL THEN 'missing ' ELSE 'nulls in ' END || entry
            FOR entry IN list_sort(list_distinct("columns"))
            IF filled[entry] IS DISTINCT FROM row_count
        ] AS errors
    FROM data_contracts JOIN feeds USING (name)
    WHERE name IS NOT NULL AND owner IS NOT NULL AND sla_hours > 0 AND "columns" IS NOT NULL
)
SELECT
    name,
    owner,
    "columns",
    len(errors) = 0 AS passed,
    errors,
    [entry FOR entry IN list_sort(map_keys(filled)) IF NOT list_contains("columns", entry)]
        AS undeclared,
    row_count
FROM checked
