-- Each subtrain file against the train file of the same name.
WITH files AS (
  SELECT regexp_replace(file_name, '\.bytes$', '') AS id, dir, path, size_bytes, listed_at
  FROM dump_files WHERE dir IN ('train', 'subtrain')
),
lines AS (
  SELECT path, line_no, regexp_replace(any_value(line), chr(13) || '$', '') AS line
  FROM dump_lines GROUP BY path, line_no
),
toks AS (SELECT path, unnest(string_split(line, ' ')) AS t FROM lines),
per AS (
  SELECT path, CAST('0x' || t AS INTEGER) AS b, count(*) AS n
  FROM toks WHERE regexp_full_match(t, '[0-9A-F]{2}') GROUP BY path, t
),
grid AS (SELECT f.id, f.dir, f.path, g.x FROM files f, range(0, 256) g(x)),
hist AS (
  SELECT g.id, g.dir, list(coalesce(p.n, 0)::BIGINT ORDER BY g.x) AS counts
  FROM grid g LEFT JOIN per p ON p.path = g.path AND p.b = g.x GROUP BY g.id, g.dir
)
SELECT s.id, t.id IS NOT NULL AS has_original, coalesce(s.counts = t.counts, false) AS same_counts
FROM (SELECT * FROM hist WHERE dir = 'subtrain') s LEFT JOIN (SELECT * FROM hist WHERE dir = 'train') t USING (id)
