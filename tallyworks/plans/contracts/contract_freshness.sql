-- How much of the transaction and sales feeds came too late for each SLA filed on them.
WITH events AS (
    SELECT 'customer_sales' AS name, logged, sale_date AS event_day, ingested_at
    FROM customer_sales
    LEFT JOIN (SELECT sale_id, min(occurred_at) AS logged FROM sale_times GROUP BY ALL) USING (sale_id)
    UNION ALL
    SELECT
        'raw_transactions',
        logged,
        CASE WHEN regexp_full_match(transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            AND transaction_date >= '0001' THEN try_cast(transaction_date AS DATE) END,
        ingested_at
    FROM raw_transactions
    LEFT JOIN (
        SELECT transaction_id, min(occurred_at) AS logged FROM transaction_times GROUP BY ALL
    ) USING (transaction_id)
),
arrivals AS (
    SELECT name, epoch_us(ingested_at) - epoch_us(coalesce(logged, event_day + 1)) AS delay
    FROM events
),
demands AS (
    SELECT name, sla_hours::BIGINT AS sla_hours, count(*) AS contracts
    FROM data_contracts
    WHERE name IN ('raw_transactions', 'customer_sales')
        AND owner IS NOT NULL
        AND sla_hours > 0
        AND "columns" IS NOT NULL
    GROUP BY ALL
)
SELECT
    name,
    sla_hours,
    contracts,
    count(delay) AS dated_rows,
    count(*) FILTER (delay > sla_hours * 3600000000) AS late_rows,
    late_rows / nullif(dated_rows, 0) AS late_share
FROM demands LEFT JOIN arrivals USING (name)
GROUP BY name, sla_hours, contracts
