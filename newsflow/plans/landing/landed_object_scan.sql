SELECT object_name, if(is_object, 'ok', 'malformed') AS status,
       uuid, published_at, title, description, snippet, language, source, categories,
       coalesce(object_name = 'landing/wire-' || published_at || '_' || uuid || '.json', false) AS name_matches
FROM ${selected_objects}
