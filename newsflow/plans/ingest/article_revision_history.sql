WITH articles AS ${message_articles}, marked AS (
    SELECT *, row(title, description, snippet, language, source, categories) AS content,
           row_number() OVER sent AS nth, lag(content) OVER sent AS previous
    FROM articles LEFT JOIN ${article_polarity} USING (article_id)
    WINDOW sent AS (PARTITION BY published_at, uuid ORDER BY msg_time, msg_partition, msg_offset)
), numbered AS (
    SELECT *, count(*) FILTER (nth = 1 OR content IS DISTINCT FROM previous)
                  OVER (PARTITION BY published_at, uuid ORDER BY nth) AS version
    FROM marked
), versions AS (
    SELECT published_at, uuid, version, label, min(msg_time) AS valid_from, count(*) AS deliveries
    FROM numbered
    GROUP BY ALL
)
SELECT published_at, uuid, version::INT AS version, valid_from, lead(valid_from) OVER history AS valid_to,
       deliveries, label, coalesce(label <> lag(label) OVER history, false) AS label_flipped
FROM versions
WINDOW history AS (PARTITION BY published_at, uuid ORDER BY version)
