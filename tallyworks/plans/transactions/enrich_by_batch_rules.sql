-- Completed transactions enriched by Python rules that see a batch at a time.
-- DuckDB upper-cases one letter to one letter, so the two that expand are replaced first.
SELECT
    transaction_id, customer_id, amount, status, transaction_date, channel,
    CASE WHEN isnan(amount) THEN NULL WHEN amount > 3000 THEN 'premium'
         WHEN amount > 1000 THEN 'standard' WHEN isfinite(amount) THEN 'basic' END AS tier,
    regexp_replace(
        upper(replace(replace(channel, 'ß', 'ss'), 'ﬁ', 'fi')), '[^A-Z]', '', 'g') AS channel_norm
FROM raw_transactions
WHERE status = 'completed'
