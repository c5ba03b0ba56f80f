-- Value, threshold and verdict of eight quality rules over all transactions.
WITH measured (rule_name, threshold, value) AS (
    SELECT 'amount_null_ratio', 0.05, count(*) FILTER (amount IS NULL) / nullif(count(*), 0)
    FROM raw_transactions
    UNION ALL
    SELECT 'customer_null_ratio', 0.05, count(*) FILTER (customer_id IS NULL) / nullif(count(*), 0)
    FROM raw_transactions
    UNION ALL
    SELECT 'duplicate_ids', 0, count(*) - count(DISTINCT transaction_id)
    FROM raw_transactions
    UNION ALL
    SELECT 'unknown_status', 0, count(*)
    FROM raw_transactions
    WHERE status IS NULL OR status NOT IN ('completed', 'pending', 'failed')
    UNION ALL
    SELECT 'orphan_rows', 0, count(customer_id)
    FROM raw_transactions ANTI JOIN customer_sales USING (customer_id)
    UNION ALL
    SELECT 'amount_max', 5000, max(amount) FILTER (isfinite(amount))
    FROM raw_transactions
    UNION ALL
    SELECT 'amount_min', 1, min(amount) FILTER (isfinite(amount))
    FROM raw_transactions
    UNION ALL
    SELECT 'row_count', 1, count(*)
    FROM raw_transactions
)
SELECT
    rule_name,
    coalesce(CASE WHEN rule_name IN ('amount_min', 'row_count') THEN value >= threshold
                  ELSE value <= threshold END, false) AS passed,
    value::DOUBLE AS value,
    threshold::DOUBLE AS threshold
FROM measured
