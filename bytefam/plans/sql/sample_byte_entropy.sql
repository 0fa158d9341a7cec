-- Shannon entropy in bits of each train file's byte distribution.
WITH files AS (
  SELECT regexp_replace(file_name, '\.bytes$', '') AS id, path FROM dump_files WHERE dir = 'train'
),
lines AS (
  SELECT path, line_no, regexp_replace(any_value(line), chr(13) || '$', '') AS line
  FROM dump_lines WHERE starts_with(path, 'train/') GROUP BY path, line_no
),
toks AS (SELECT path, unnest(string_split(line, ' ')) AS t FROM lines),
per AS (
  SELECT path, t, count(*) AS n FROM toks WHERE regexp_full_match(t, '[0-9A-F]{2}') GROUP BY path, t
),
tot AS (SELECT path, sum(n) AS total, count(*) AS n_distinct FROM per GROUP BY path),
ent AS (
  SELECT p.path, -sum((p.n / t.total) * log2(p.n / t.total)) AS entropy
  FROM per p JOIN tot t USING (path) GROUP BY p.path
)
SELECT f.id, coalesce(t.total, 0)::BIGINT AS n_bytes, coalesce(t.n_distinct, 0)::INTEGER AS n_distinct, e.entropy
FROM files f LEFT JOIN tot t USING (path) LEFT JOIN ent e USING (path)
