-- Test rows whose counts equal a training row's.
WITH fr AS (
  SELECT line_no, string_split(line, ',') AS f FROM feature_csv
  WHERE file = 'hex_file_token_count_feature.csv' AND split_part(line, ',', 1) <> 'ID'
),
rows AS (
  SELECT f[1] AS id, f[2] AS label, list_transform(f[3:258], lambda x: CAST(x AS BIGINT)) AS counts FROM fr
),
sided AS (SELECT id, counts, CASE WHEN CAST('0x' || substr(md5('42:' || id), 1, 8) AS UBIGINT) / 4294967296.0 < 0.7 THEN 'train' ELSE 'test' END AS side FROM rows),
tr AS (SELECT counts, count(*) AS n FROM sided WHERE side = 'train' GROUP BY counts)
SELECT s.id, t.n::BIGINT AS n_matches FROM sided s JOIN tr t ON s.counts = t.counts WHERE s.side = 'test'
