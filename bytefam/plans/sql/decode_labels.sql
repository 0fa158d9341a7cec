-- Label indices and their decoded text.
WITH fr AS (
  SELECT line_no, string_split(line, ',') AS f FROM feature_csv
  WHERE file = 'hex_file_token_count_feature.csv' AND split_part(line, ',', 1) <> 'ID'
),
rows AS (
  SELECT f[1] AS id, f[2] AS label, list_transform(f[3:258], lambda x: CAST(x AS BIGINT)) AS counts FROM fr
),
freq AS (SELECT CAST(CAST(label AS DOUBLE) AS VARCHAR) AS label, count(*) AS n FROM rows GROUP BY 1),
idx AS (SELECT label, n, (row_number() OVER (ORDER BY n DESC, label) - 1)::INTEGER AS label_index FROM freq)
SELECT r.id, i.label_index::DOUBLE AS indexed_label, i.label AS decoded_label
FROM rows r JOIN idx i ON i.label = CAST(CAST(r.label AS DOUBLE) AS VARCHAR)
