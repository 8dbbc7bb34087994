WITH rejects AS ${message_quarantine}, documents AS (
    SELECT *, try(decode(repaired_value)) AS raw FROM message_repairs JOIN rejects USING (msg_partition, msg_offset)
), landed AS (
    SELECT * FROM ${decoded_documents}
    WHERE uuid IS NOT NULL AND published_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY msg_partition, msg_offset ORDER BY repaired_at, repair_id) = 1
), ranked AS (
    SELECT msg_partition, msg_offset, repair_id, uuid, published_at,
           row_number() OVER newest_first = 1 AS wins, first_value(raw) OVER newest_first AS current_raw
    FROM (SELECT * FROM landed UNION ALL BY NAME SELECT * FROM ${message_decode})
    WINDOW newest_first AS (PARTITION BY published_at, uuid ORDER BY msg_time DESC, msg_partition DESC, msg_offset DESC)
), offered AS (
    SELECT msg_partition, msg_offset, count(*) AS n FROM message_repairs GROUP BY ALL
)
SELECT msg_partition, msg_offset, reason, coalesce(n, 0) AS offers,
       CASE WHEN wins THEN 'current' WHEN NOT wins THEN 'superseded' WHEN n > 0 THEN 'still_rejected'
            ELSE 'no_offer' END AS outcome,
       repair_id, uuid, published_at, current_raw
FROM rejects
LEFT JOIN offered USING (msg_partition, msg_offset)
LEFT JOIN ranked USING (msg_partition, msg_offset)
