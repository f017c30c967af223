SELECT page_ord, page, hit_ord, object_id, n_more FROM (
  SELECT CAST(dense_rank() OVER (ORDER BY best) AS BIGINT) AS page_ord, page,
    CAST(row_number() OVER (PARTITION BY page ORDER BY CASE WHEN object_id = page THEN 0 ELSE 1 END, rank) AS INTEGER) AS hit_ord,
    object_id, CAST(greatest(n_hits - 3, 0) AS BIGINT) AS n_more
  FROM (
    SELECT *, min(rank) OVER (PARTITION BY page) AS best, count(*) OVER (PARTITION BY page) AS n_hits FROM (
      SELECT *, split_part(href, '#', 1) AS page FROM (
        SELECT row_number() OVER (ORDER BY score DESC, object_id) AS rank, object_id, href FROM (
          SELECT object_id, href, (CASE WHEN contains(lower(title), 'trial') THEN 20 ELSE 0 END)
            + (CASE WHEN contains(lower(section), 'trial') THEN 20 ELSE 0 END)
            + (CASE WHEN contains(lower(text), 'trial') THEN 10 ELSE 0 END) AS score
          FROM search_records
        ) WHERE score > 0
      ) WHERE rank <= 50
    )
  )
) WHERE hit_ord <= 3
