-- The rows of the caller's `documents`, with the article fields of the JSON text in their column `raw`.
SELECT * EXCLUDE (doc),
       doc IS NOT NULL AS is_object,
       doc ->> 'uuid' AS uuid,
       doc ->> 'published_at' AS published_at,
       doc ->> 'title' AS title,
       doc ->> 'description' AS description,
       doc ->> 'snippet' AS snippet,
       doc ->> 'language' AS language,
       doc ->> 'source' AS source,
       if(json_type(doc, 'categories') = 'ARRAY', doc ->> '$.categories[*]', NULL) AS categories
FROM (SELECT *, if(try(json_type(raw)) = 'OBJECT', raw, NULL) AS doc FROM documents)
