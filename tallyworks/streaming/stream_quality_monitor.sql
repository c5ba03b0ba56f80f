-- Three quality rules for each arrival day, to show when the feed broke.
WITH days AS (
    SELECT
        ingested_at::DATE AS ingest_day,
        count(*) AS row_count,
        count(*) FILTER (amount IS NULL) AS amount_null_ratio,
        count(*) FILTER (customer_id IS NULL) AS customer_null_ratio,
        count(*) FILTER (status IS NULL OR status NOT IN ('completed', 'pending', 'failed'))
            AS unknown_status_ratio
    FROM raw_transactions
    GROUP BY ALL
)
SELECT
    ingest_day,
    rule_name,
    broken * 20 <= row_count AS passed,
    broken / row_count AS value,
    0.05::DOUBLE AS threshold,
    row_count
FROM days
UNPIVOT (broken FOR rule_name IN (amount_null_ratio, customer_null_ratio, unknown_status_ratio))
