SELECT category, CAST(n AS BIGINT) AS n FROM (
  SELECT category, count(DISTINCT post_id) AS n FROM (SELECT post_id, unnest(categories) AS category FROM posts) GROUP BY category
  UNION ALL SELECT NULL, count(*) FROM posts
)
