-- Side of each feature row by the seeded hash of its id.
WITH fr AS (
  SELECT line_no, string_split(line, ',') AS f FROM feature_csv
  WHERE file = 'hex_file_token_count_feature.csv' AND split_part(line, ',', 1) <> 'ID'
),
rows AS (
  SELECT f[1] AS id, f[2] AS label, list_transform(f[3:258], lambda x: CAST(x AS BIGINT)) AS counts FROM fr
)
SELECT id, CASE WHEN CAST('0x' || substr(md5('42:' || id), 1, 8) AS UBIGINT) / 4294967296.0 < 0.7 THEN 'train' ELSE 'test' END AS side FROM rows
