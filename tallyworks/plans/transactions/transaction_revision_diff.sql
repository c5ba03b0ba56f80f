-- Redelivered transactions, with real corrections told from plain repeats.
WITH earliest AS (
    FROM raw_transactions
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id
        ORDER BY ingested_at ASC, status NULLS LAST, amount NULLS LAST, customer_id NULLS LAST,
            transaction_date NULLS LAST, channel NULLS LAST
    ) = 1
),
latest AS (
    FROM raw_transactions
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id
        ORDER BY ingested_at DESC, status NULLS LAST, amount NULLS LAST, customer_id NULLS LAST,
            transaction_date NULLS LAST, channel NULLS LAST
    ) = 1
),
counts AS (
    SELECT transaction_id, count(*) AS deliveries FROM raw_transactions GROUP BY ALL
),
compared AS (
    SELECT
        transaction_id,
        deliveries,
        list_filter([
            CASE WHEN a.customer_id IS DISTINCT FROM b.customer_id THEN 'customer_id' END,
            CASE WHEN a.amount IS DISTINCT FROM b.amount THEN 'amount' END,
            CASE WHEN a.status IS DISTINCT FROM b.status THEN 'status' END,
            CASE WHEN a.transaction_date IS DISTINCT FROM b.transaction_date
                THEN 'transaction_date' END,
            CASE WHEN a.channel IS DISTINCT FROM b.channel THEN 'channel' END
        ], lambda entry: entry IS NOT NULL) AS changed_fields,
        a.status AS first_status,
        b.status AS latest_status
    FROM counts JOIN earliest AS a USING (transaction_id) JOIN latest AS b USING (transaction_id)
    WHERE a.ingested_at < b.ingested_at
)
SELECT
    transaction_id,
    deliveries,
    len(changed_fields) = 0 AS unchanged,
    changed_fields,
    first_status,
    latest_status
FROM compared
