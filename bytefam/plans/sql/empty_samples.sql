-- Train files without a single valid byte token.
WITH files AS (
  SELECT regexp_replace(file_name, '\.bytes$', '') AS id, path, size_bytes, listed_at
  FROM dump_files WHERE dir = 'train'
),
lines AS (
  SELECT path, line_no, regexp_replace(any_value(line), chr(13) || '$', '') AS line
  FROM dump_lines WHERE starts_with(path, 'train/') GROUP BY path, line_no
),
pl AS (SELECT path, string_split(line, ' ') AS p FROM lines),
stats AS (
  SELECT path, count(*) AS n_lines, sum(len(p)) AS n_pieces,
         sum(len(list_filter(p, lambda x: regexp_full_match(x, '[0-9A-F]{2}')))) AS n_valid,
         sum(len(list_filter(p, lambda x: x = '??'))) AS n_unreadable
  FROM pl GROUP BY path
)
SELECT f.id, f.size_bytes, coalesce(n_lines, 0)::BIGINT AS n_lines
FROM files f LEFT JOIN stats s USING (path) WHERE coalesce(n_valid, 0) = 0
