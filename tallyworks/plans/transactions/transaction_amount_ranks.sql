-- Every completed transaction ranked by amount across the whole table.
SELECT
    row_number() OVER (ORDER BY amount DESC, transaction_id) AS row_num,
    transaction_id,
    amount,
    rank() OVER by_amount AS rank,
    dense_rank() OVER by_amount AS dense_rank
FROM raw_transactions
WHERE status = 'completed' AND isfinite(amount)
WINDOW by_amount AS (ORDER BY amount DESC)
