-- Each customer's five largest completed transactions.
SELECT
    customer_id,
    row_number() OVER (PARTITION BY customer_id ORDER BY amount DESC, transaction_id)::INTEGER
        AS place,
    transaction_id,
    amount
FROM raw_transactions
WHERE status = 'completed' AND isfinite(amount)
QUALIFY place <= 5
