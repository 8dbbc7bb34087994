WITH articles AS (SELECT * FROM ${selected_objects} WHERE is_object)
SELECT published_day, count(*) AS objects, count(DISTINCT uuid) AS uuids,
       sum(strlen(raw))::BIGINT AS content_bytes, max(updated_at) AS last_update
FROM articles JOIN ${published_instants} USING (article_id)
GROUP BY published_day
