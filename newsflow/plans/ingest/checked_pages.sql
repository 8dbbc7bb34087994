-- Each page's status, and the elements of its list as JSON.
SELECT poll_id,
       polled_at,
       if(json_type(doc, 'data') = 'ARRAY', json_extract(doc, '$.data[*]'), NULL) AS items,
       CASE WHEN doc IS NULL THEN 'malformed'
            WHEN items IS NULL THEN 'no_data'
            WHEN len(items) = 0 THEN 'empty'
            ELSE 'ok' END AS status
FROM (SELECT *, if(try(json_type(body)) = 'OBJECT', body, NULL) AS doc FROM feed_pages)
