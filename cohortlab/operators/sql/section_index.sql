SELECT object_id, post_id, anchor, is_page, n_words, post_id IN (SELECT post_id FROM posts) AND post_id IS NOT NULL AS listed,
  CAST(CASE WHEN post_id IS NOT NULL THEN count_if(NOT is_page) OVER (PARTITION BY post_id) END AS BIGINT) AS n_sections
FROM (
  SELECT object_id,
    CAST(nullif(regexp_extract(href, '^posts/p(\d+)/index\.html(#.*)?$', 1), '') AS BIGINT) AS post_id,
    CASE WHEN contains(object_id, '#') THEN split_part(object_id, '#', -1) END AS anchor,
    section = '' AS is_page,
    CAST(len(regexp_extract_all(text, '[^\s\x{85}\x{0B}\p{Z}]+')) AS BIGINT) AS n_words
  FROM search_records
)
