-- Manifest data lines that extraction would reject or mishandle.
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
listed AS (
  SELECT DISTINCT dir AS folder, regexp_replace(file_name, '\.bytes$', '') AS id FROM dump_files
)
SELECT manifest, line_no, line, reason FROM (
  SELECT m.manifest, m.line_no, m.line,
    CASE WHEN m.n_fields <> 2 THEN 'field_count'
         WHEN starts_with(m.id, '_') THEN 'leading_underscore'
         WHEN l.id IS NULL THEN 'no_dump_file'
         WHEN NOT regexp_full_match(m.label, '[+-]?[0-9]+') THEN 'label_not_numeric' END AS reason
  FROM mdata m LEFT JOIN listed l ON l.folder = CASE WHEN m.manifest = 'subtrainLabels.csv' THEN 'subtrain' ELSE 'train' END AND l.id = m.id
) WHERE reason IS NOT NULL
