-- What each document loses to 100-byte strings that occurred earlier, worked out byte by byte.
WITH texts AS (
    SELECT doc_id, encode(coalesce(text, '')) AS data, octet_length(data) AS n_bytes FROM documents
),
places AS MATERIALIZED (
    SELECT doc_id, place, data[place + 1:place + 100] AS ahead
    FROM (SELECT doc_id, data, unnest(range(n_bytes)) AS place FROM texts)
),
windows AS (
    SELECT doc_id, place, ahead[1:1] AS byte,
        octet_length(ahead) = 100 AND row_number() OVER (PARTITION BY ahead ORDER BY doc_id, place) > 1
            AS repeated
    FROM places
),
covered AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 99 PRECEDING) AS removed
    FROM windows
),
runs AS (
    SELECT *, removed AND NOT lag(removed, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens
    FROM covered
)
SELECT doc_id, n_bytes,
    count(*) FILTER (removed) AS n_removed,
    count(*) FILTER (opens) AS n_spans,
    sha256(unhex(coalesce(string_agg(hex(byte), '' ORDER BY place) FILTER (NOT removed), '')))
        AS kept_sha256
FROM (SELECT doc_id, n_bytes FROM texts) LEFT JOIN runs USING (doc_id)
GROUP BY doc_id, n_bytes
