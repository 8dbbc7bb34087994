SELECT member.key AS member_name,
       CASE WHEN member.type = 'VARCHAR' THEN 'string'
            WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(member.type) END AS json_type,
       count(*) AS objects, min(updated_at) AS first_seen, max(updated_at) AS last_seen,
       member.key IN (
           'uuid', 'published_at', 'title', 'description', 'snippet', 'language', 'source', 'categories'
       ) AS declared
FROM ${selected_objects} o, json_each(if(o.is_object, o.raw, NULL)) member
GROUP BY ALL
