WITH paired AS (
    SELECT a.article_id, uuid, published_at, m.article_id IS NOT NULL AS sent,
           struct_pack(a.title, a.description, a.snippet, a.language, a.source, a.categories) AS held,
           struct_pack(m.title, m.description, m.snippet, m.language, m.source, m.categories) AS offered
    FROM articles a FULL JOIN ${last_versions} m USING (published_at, uuid)
)
SELECT article_id, uuid, published_at, unnest(if(sent, offered, held)),
       CASE WHEN article_id IS NULL THEN 'inserted'
            WHEN sent AND offered IS DISTINCT FROM held THEN 'updated'
            ELSE 'unchanged' END AS action
FROM paired
