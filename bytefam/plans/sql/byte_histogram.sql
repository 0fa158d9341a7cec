-- Per train file, occurrences of each valid byte token in byte order, zero-filled.
WITH files AS (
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
)
SELECT id, counts FROM hist
