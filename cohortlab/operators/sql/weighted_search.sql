SELECT * FROM (
  SELECT row_number() OVER (ORDER BY score DESC, object_id) AS rank, object_id, href, score FROM (
    SELECT object_id, href, CAST((CASE WHEN contains(lower(title), 'trial') THEN 20 ELSE 0 END)
      + (CASE WHEN contains(lower(section), 'trial') THEN 20 ELSE 0 END)
      + (CASE WHEN contains(lower(text), 'trial') THEN 10 ELSE 0 END) AS INTEGER) AS score
    FROM search_records
  ) WHERE score > 0
) WHERE rank <= 50
