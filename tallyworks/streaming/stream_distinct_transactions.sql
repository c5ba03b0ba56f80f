-- Each transaction record once, however its copies were spread over the batches.
SELECT DISTINCT transaction_id, customer_id, amount, status, transaction_date, channel
FROM raw_transactions
