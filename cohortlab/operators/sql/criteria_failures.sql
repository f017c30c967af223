-- with: current
SELECT study_id, CAST(row_ord AS INTEGER) AS row_ord, criterion, d.field_label AS label, CAST(n AS BIGINT) AS n
FROM (
  SELECT study_id, unnest([
    {'row_ord': 1, 'criterion': 'incl1', 'n': count_if(incl1 = 0)},
    {'row_ord': 2, 'criterion': 'incl2', 'n': count_if(incl2 = 0)},
    {'row_ord': 3, 'criterion': 'incl3', 'n': count_if(incl3 = 0)},
    {'row_ord': 4, 'criterion': 'incl4', 'n': count_if(incl4 = 0)},
    {'row_ord': 5, 'criterion': 'surveyed', 'n': count(*)},
    {'row_ord': 6, 'criterion': 'failed', 'n': count_if(met_incl = 0)},
    {'row_ord': 7, 'criterion': 'met', 'n': count_if(met_incl = 1)}], recursive := true)
  FROM current WHERE event = 'prescreening' GROUP BY study_id
) LEFT JOIN field_dictionary d ON d.variable = criterion AND criterion IN ('incl1', 'incl2', 'incl3', 'incl4')
