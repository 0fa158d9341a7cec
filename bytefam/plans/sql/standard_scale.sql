-- Each feature divided by its sample standard deviation over all rows, not centred.
WITH fr AS (
  SELECT line_no, string_split(line, ',') AS f FROM feature_csv
  WHERE file = 'hex_file_token_count_feature.csv' AND split_part(line, ',', 1) <> 'ID'
),
rows AS (
  SELECT f[1] AS id, f[2] AS label, list_transform(f[3:258], lambda x: CAST(x AS BIGINT)) AS counts FROM fr
),
long AS (SELECT x, counts[x + 1]::DOUBLE AS v FROM rows, range(0, 256) g(x)),
st AS (SELECT x, min(v) AS lo, max(v) AS hi, stddev_samp(v) AS sd FROM long GROUP BY x),
stl AS (SELECT list(lo ORDER BY x) AS lo, list(hi ORDER BY x) AS hi, list(sd ORDER BY x) AS sd FROM st)
SELECT id, list_transform(range(1, 257), lambda i: CASE WHEN coalesce(sd[i], 0) = 0 THEN 0.0
       ELSE counts[i] / sd[i] END) AS features FROM rows, stl
