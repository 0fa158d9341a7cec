-- Per byte column of the old feature rows: min, max, mean and sample standard deviation.
WITH fr AS (
  SELECT line_no, string_split(line, ',') AS f FROM feature_csv
  WHERE file = 'hex_file_token_count_feature.csv' AND split_part(line, ',', 1) <> 'ID'
),
rows AS (
  SELECT f[1] AS id, f[2] AS label, list_transform(f[3:258], lambda x: CAST(x AS BIGINT)) AS counts FROM fr
),
long AS (SELECT x, counts[x + 1] AS v FROM rows, range(0, 256) g(x))
SELECT printf('%02X', x) AS token, count(*)::BIGINT AS n, min(v)::DOUBLE AS min, max(v)::DOUBLE AS max,
       avg(v::DOUBLE) AS mean, stddev_samp(v::DOUBLE) AS stddev
FROM long GROUP BY x
