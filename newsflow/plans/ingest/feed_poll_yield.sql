WITH shown AS (
    SELECT poll_id, row_number() OVER (PARTITION BY published_at, uuid ORDER BY polled_at, poll_id) AS showing
    FROM (SELECT DISTINCT poll_id, polled_at, published_at, uuid FROM ${feed_elements})
    WHERE published_at IS NOT NULL AND uuid IS NOT NULL
)
SELECT poll_id, status, coalesce(len(items), 0)::INT AS elements,
       count(showing)::INT AS article_keys, (count(*) FILTER (showing = 1))::INT AS new_keys
FROM ${checked_pages} LEFT JOIN shown USING (poll_id)
GROUP BY ALL
