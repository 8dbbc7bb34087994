WITH copies AS (
    SELECT published_at, uuid, 'feed' AS place FROM ${feed_elements}
    UNION ALL SELECT published_at, uuid, 'topic' FROM ${message_decode}
    UNION ALL SELECT published_at, uuid, 'corpus' FROM articles
)
SELECT published_at, uuid,
       count(*) FILTER (place = 'feed') AS feed_copies,
       count(*) FILTER (place = 'topic') AS topic_copies,
       count(*) FILTER (place = 'corpus') AS landed_copies,
       CASE WHEN landed_copies > 0 THEN 'landed'
            WHEN topic_copies > 0 THEN 'not_landed'
            ELSE 'not_published' END AS status
FROM copies
WHERE published_at IS NOT NULL AND uuid IS NOT NULL
GROUP BY published_at, uuid
