-- The readable row keys that fail to identify a single transaction.
-- DuckDB upper-cases one letter to one letter, so the two that expand are replaced first.
WITH keyed AS (
    SELECT
        transaction_id,
        concat_ws('_', customer_id, replace(transaction_date, '-', ''),
            upper(replace(replace(channel[1:3], 'ß', 'ss'), 'ﬁ', 'fi'))) AS row_key
    FROM raw_transactions
    WHERE status = 'completed'
)
SELECT
    row_key,
    count(DISTINCT transaction_id) AS transactions,
    count(*) AS row_count,
    min(transaction_id) AS first_id,
    max(transaction_id) AS last_id
FROM keyed
GROUP BY row_key
HAVING transactions >= 2
