WITH dropped AS (SELECT coalesce(list(word), []) AS stop_list FROM stop_words WHERE word <> 'not')
SELECT article_id,
       title || ' ' || description || ' ' || snippet AS "text",
       -- DuckDB lowercases a dotted capital I to a plain i, where Unicode keeps the dot as a combining mark.
       lower(replace("text", chr(304), 'i' || chr(775))) AS lowercased,
       regexp_replace(lowercased, '[^a-z \t-\r]', '', 'g') AS cleaned,
       list_filter(tokens, lambda token: NOT list_contains(stop_list, token)) AS kept_tokens
FROM articles JOIN ${article_words} USING (article_id), dropped
