-- Each article's distinct categories.
SELECT DISTINCT * FROM (SELECT article_id, unnest(categories) AS category FROM articles) WHERE category IS NOT NULL
