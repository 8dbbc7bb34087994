-- The objects with the landing prefix and suffix, decoded.
WITH documents AS (
    SELECT object_name, updated_at, content AS raw
    FROM bucket_objects
    WHERE starts_with(object_name, 'landing/wire-') AND ends_with(object_name, '.json')
)
SELECT object_name AS article_id, * FROM ${decoded_documents}
