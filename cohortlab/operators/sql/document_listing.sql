SELECT * FROM (
  SELECT row_number() OVER (ORDER BY post_date DESC NULLS LAST, post_id) AS position, post_id, title, post_date, author, categories FROM posts
) WHERE position <= 50
