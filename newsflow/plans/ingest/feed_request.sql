SELECT poll_id, pos, uuid, published_at, title, description, snippet, language, source, categories
FROM ${feed_elements}
WHERE language = 'en'
QUALIFY row_number() OVER (PARTITION BY poll_id ORDER BY pos) <= 3
