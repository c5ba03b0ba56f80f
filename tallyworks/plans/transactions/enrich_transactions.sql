-- Completed transactions with tier, risk score, normalised channel and row key.
-- DuckDB upper-cases one letter to one letter, so the two that expand are replaced first.
SELECT
    transaction_id, customer_id, amount, status, transaction_date, channel,
    CASE WHEN amount > 3000 THEN 'premium' WHEN amount > 1000 THEN 'standard' ELSE 'basic' END
        AS tier,
    (CASE WHEN tier = 'basic' THEN 0.1
          WHEN tier = 'premium' AND channel = 'online' THEN 0.9
          ELSE 0.5 END)::DOUBLE AS risk_score,
    upper(regexp_replace(channel, '[^A-Za-z]', '', 'g')) AS channel_norm,
    concat_ws('_', customer_id, replace(transaction_date, '-', ''),
        upper(replace(replace(channel[1:3], 'ß', 'ss'), 'ﬁ', 'fi'))) AS row_key
FROM raw_transactions
WHERE status = 'completed'
