-- Every transaction's date text, padded and parsed where that needs no guessing.
WITH parsed AS (
    SELECT
        transaction_id,
        transaction_date,
        CASE WHEN regexp_full_match(transaction_date, ' *[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} *')
                AND try_cast(transaction_date AS DATE) >= DATE '0001-01-01'
            THEN try_cast(transaction_date AS DATE) END AS txn_day
    FROM raw_transactions
)
SELECT
    transaction_id,
    transaction_date,
    strftime(txn_day, '%Y-%m-%d') AS padded_date,
    txn_day,
    CASE WHEN txn_day IS NULL THEN 'invalid' WHEN padded_date = transaction_date THEN 'valid'
         ELSE 'repaired' END AS outcome
FROM parsed
