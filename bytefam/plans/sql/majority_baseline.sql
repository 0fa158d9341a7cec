-- Accuracy of always predicting the most frequent training label.
WITH fr AS (
  SELECT line_no, string_split(line, ',') AS f FROM feature_csv
  WHERE file = 'hex_file_token_count_feature.csv' AND split_part(line, ',', 1) <> 'ID'
),
rows AS (
  SELECT f[1] AS id, f[2] AS label, list_transform(f[3:258], lambda x: CAST(x AS BIGINT)) AS counts FROM fr
),
sided AS (SELECT CAST(label AS DOUBLE) AS label, CASE WHEN CAST('0x' || substr(md5('42:' || id), 1, 8) AS UBIGINT) / 4294967296.0 < 0.7 THEN 'train' ELSE 'test' END AS side FROM rows),
top AS (SELECT label FROM sided WHERE side = 'train' GROUP BY label ORDER BY count(*) DESC, label LIMIT 1)
SELECT (SELECT label FROM top) AS label, count(*)::BIGINT AS n_test,
       count(*) FILTER (WHERE label = (SELECT label FROM top))::BIGINT AS n_majority,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE label = (SELECT label FROM top)) / count(*) END AS accuracy
FROM sided WHERE side = 'test'
