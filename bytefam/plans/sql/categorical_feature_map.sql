-- Category index of each value of the features with at most 9 values.
WITH fr AS (
  SELECT line_no, string_split(line, ',') AS f FROM feature_csv
  WHERE file = 'hex_file_token_count_feature.csv' AND split_part(line, ',', 1) <> 'ID'
),
rows AS (
  SELECT f[1] AS id, f[2] AS label, list_transform(f[3:258], lambda x: CAST(x AS BIGINT)) AS counts FROM fr
),
vals AS (SELECT DISTINCT x, counts[x + 1]::DOUBLE AS v FROM rows, range(0, 256) g(x)),
cat AS (SELECT x FROM vals GROUP BY x HAVING count(*) <= 9)
SELECT v.x::INTEGER AS feature, v.v AS value,
       (row_number() OVER (PARTITION BY v.x ORDER BY v.v <> 0, v.v) - 1)::INTEGER AS category
FROM vals v JOIN cat c USING (x)
