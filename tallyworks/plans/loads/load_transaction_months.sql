-- Every transaction once, labelled with the month in which it arrived.
SELECT *, strftime(ingested_at, '%Y-%m') AS load_month
FROM raw_transactions
