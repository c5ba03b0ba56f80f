-- Completed transactions enriched by Python rules that see one row at a time.
-- DuckDB upper-cases one letter to one letter, so the two that expand are replaced first.
SELECT
    transaction_id, customer_id, amount, status, transaction_date, channel,
    CASE WHEN isnan(amount) THEN 'basic' WHEN amount > 3000 THEN 'premium'
         WHEN amount > 1000 THEN 'standard' ELSE 'basic' END AS tier,
    (CASE WHEN tier = 'basic' THEN 0.1
          WHEN tier = 'premium' AND channel = 'online' THEN 0.9
          ELSE 0.5 END)::DOUBLE AS risk_score,
    coalesce(regexp_replace(
        upper(replace(replace(channel, 'ß', 'ss'), 'ﬁ', 'fi')), '[^A-Z]', '', 'g'), 'UNKNOWN')
        AS channel_norm,
    coalesce(customer_id || '_' || replace(transaction_date, '-', '') || '_'
        || coalesce(nullif(upper(replace(replace(channel[1:3], 'ß', 'ss'), 'ﬁ', 'fi')), ''), 'X'),
        'UNKNOWN') AS row_key
FROM raw_transactions
WHERE status = 'completed'
