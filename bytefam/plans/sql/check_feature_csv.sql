-- Lines of both feature files that reading would reject.
WITH fl AS (SELECT file, line_no, string_split(line, ',') AS f FROM feature_csv WHERE split_part(line, ',', 1) <> 'ID')
SELECT file, line_no, reason FROM (
  SELECT file, line_no,
    CASE WHEN len(f) <> 258 THEN 'field_count'
         WHEN NOT regexp_full_match(f[2], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN 'label_not_numeric'
         WHEN len(list_filter(f[3:258], lambda x: NOT regexp_full_match(x, '[+-]?[0-9]+'))) > 0 THEN 'count_not_integer' END AS reason
  FROM fl
) WHERE reason IS NOT NULL
