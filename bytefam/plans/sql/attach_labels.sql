-- One row per train manifest data line with the byte histogram of its file.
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
files AS (
  SELECT regexp_replace(file_name, '\.bytes$', '') AS id, path, size_bytes, listed_at
  FROM dump_files WHERE dir = 'train'
),
lines AS (
  SELECT path, line_no, regexp_replace(any_value(line), chr(13) || '$', '') AS line
  FROM dump_lines WHERE starts_with(path, 'train/') GROUP BY path, line_no
),
toks AS (SELECT path, unnest(string_split(line, ' ')) AS t FROM lines),
per AS (
  SELECT path, CAST('0x' || t AS INTEGER) AS b, count(*) AS n
  FROM toks WHERE regexp_full_match(t, '[0-9A-F]{2}') GROUP BY path, t
),
grid AS (SELECT f.id, f.path, g.x FROM files f, range(0, 256) g(x)),
hist AS (
  SELECT g.id, list(coalesce(p.n, 0)::BIGINT ORDER BY g.x) AS counts
  FROM grid g LEFT JOIN per p ON p.path = g.path AND p.b = g.x GROUP BY g.id
),
feat AS (SELECT r.id, r.label, coalesce(h.counts, list_transform(range(0, 256), lambda x: 0::BIGINT)) AS counts FROM trows r LEFT JOIN hist h USING (id))
SELECT id, label, counts FROM feat
