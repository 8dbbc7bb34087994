SELECT *, to_json(article)::VARCHAR AS message
FROM (SELECT uuid, published_at, title, description, snippet, language, source, categories FROM articles) article
