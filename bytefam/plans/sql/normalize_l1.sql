-- Feature rows divided by their L1 norm.
WITH fr AS (
  SELECT line_no, string_split(line, ',') AS f FROM feature_csv
  WHERE file = 'hex_file_token_count_feature.csv' AND split_part(line, ',', 1) <> 'ID'
),
rows AS (
  SELECT f[1] AS id, f[2] AS label, list_transform(f[3:258], lambda x: CAST(x AS BIGINT)) AS counts FROM fr
)
SELECT id, list_transform(counts, lambda c: CASE WHEN list_sum(list_transform(counts, lambda y: abs(y))) = 0 THEN c::DOUBLE
       ELSE c / list_sum(list_transform(counts, lambda y: abs(y)))::DOUBLE END) AS features FROM rows
