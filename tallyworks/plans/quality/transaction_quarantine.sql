-- All transactions, stored as an accepted and a quarantined table and read back.
WITH checked AS (
    SELECT
        transaction_id, customer_id, amount, status, transaction_date, channel,
        list_filter([
            CASE WHEN customer_id IS NULL THEN 'customer_id required' END,
            CASE WHEN amount IS NULL THEN 'amount required' END,
            CASE WHEN NOT isfinite(amount) OR amount <= 0 THEN 'amount invalid' END,
            CASE WHEN status IS NULL OR status NOT IN ('completed', 'pending', 'failed')
                THEN 'status invalid' END,
            CASE WHEN NOT coalesce(regexp_full_match(transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                    AND try_cast(transaction_date AS DATE) >= DATE '0001-01-01', false)
                THEN 'transaction_date invalid' END,
            CASE WHEN coalesce(channel, '') = '' THEN 'channel required' END
        ], lambda entry: entry IS NOT NULL) AS errors
    FROM raw_transactions
)
SELECT * EXCLUDE (errors), len(errors) = 0 AS accepted, errors
FROM checked
