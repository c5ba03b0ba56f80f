-- Transactions completed in any case or padding, flagged if their amount is above 1500.
SELECT
    transaction_id, customer_id, amount, status, transaction_date, channel,
    coalesce(amount > 1500, false) AS high_revenue,
    upper(trim(status, ' ')) AS status_clean
FROM raw_transactions
WHERE status_clean = 'COMPLETED'
