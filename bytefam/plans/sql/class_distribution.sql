-- Manifest rows and distinct samples per class label.
WITH m0 AS (
  SELECT manifest, line_no, line, regexp_replace(line, '^' || chr(65279), '') AS c FROM manifest_lines
),
m1 AS (
  SELECT *,
    length(regexp_replace(c, '"(?:[^"]|"")*"', '', 'g')) - length(replace(regexp_replace(c, '"(?:[^"]|"")*"', '', 'g'), ',', '')) + 1 AS n_fields,
    regexp_extract(c, '^("(?:[^"]|"")*"|[^,]*)', 1) AS f0,
    regexp_extract(c, '^("(?:[^"]|"")*"|[^,]*),("(?:[^"]|"")*"|[^,]*)$', 1) AS a,
    regexp_extract(c, '^("(?:[^"]|"")*"|[^,]*),("(?:[^"]|"")*"|[^,]*)$', 2) AS b
  FROM m0
),
mdata AS (
  SELECT manifest, line_no, line, n_fields,
         CASE WHEN n_fields = 2 THEN CASE WHEN length(a) >= 2 AND starts_with(a, '"') AND ends_with(a, '"') THEN replace(substr(a, 2, length(a) - 2), '""', '"') ELSE a END END AS id,
         CASE WHEN n_fields = 2 THEN CASE WHEN length(b) >= 2 AND starts_with(b, '"') AND ends_with(b, '"') THEN replace(substr(b, 2, length(b) - 2), '""', '"') ELSE b END END AS label
  FROM m1 WHERE c <> '' AND CASE WHEN length(f0) >= 2 AND starts_with(f0, '"') AND ends_with(f0, '"') THEN replace(substr(f0, 2, length(f0) - 2), '""', '"') ELSE f0 END <> 'Id'
),
mrows AS (SELECT manifest, line_no, id, label FROM mdata WHERE n_fields = 2),
trows AS (SELECT id, label FROM mrows WHERE manifest = 'trainLabels.csv'),
per AS (SELECT label, count(*) AS n_lines, count(DISTINCT id) AS n_ids FROM trows GROUP BY label)
SELECT p.label, p.class_id, f.family, p.n_lines::BIGINT AS n_lines, p.n_ids::BIGINT AS n_ids
FROM (SELECT *, CASE WHEN regexp_full_match(label, '[+-]?[0-9]+') THEN TRY_CAST(label AS INTEGER) END AS class_id FROM per) p
LEFT JOIN families f ON f.class_id = p.class_id
