-- Every list element of every usable page, decoded.
WITH documents AS (
    SELECT poll_id, polled_at, (generate_subscripts(items, 1) - 1)::INT AS pos,
           nullif(unnest(items)::VARCHAR, 'null') AS raw
    FROM ${checked_pages}
)
SELECT * FROM ${decoded_documents}
