WITH articles AS ${last_versions}
SELECT uuid, published_at, title, description, snippet, language, source, categories,
       'landing/wire-' || published_at || '_' || uuid || '.json' AS object_name, published_day, raw
FROM articles JOIN ${published_instants} USING (article_id)
