-- The 20 feature rows with the smallest id.
WITH fr AS (
  SELECT line_no, string_split(line, ',') AS f FROM feature_csv
  WHERE file = 'hex_file_token_count_feature.csv' AND split_part(line, ',', 1) <> 'ID'
),
rows AS (
  SELECT f[1] AS id, f[2] AS label, list_transform(f[3:258], lambda x: CAST(x AS BIGINT)) AS counts FROM fr
)
SELECT id, label, list_transform(counts, lambda c: c::DOUBLE) AS counts FROM rows ORDER BY id LIMIT 20
