-- Valid occurrences of each byte token per dump folder.
WITH lines AS (
  SELECT path, line_no, regexp_replace(any_value(line), chr(13) || '$', '') AS line
  FROM dump_lines GROUP BY path, line_no
),
toks AS (SELECT path, unnest(string_split(line, ' ')) AS t FROM lines),
per AS (
  SELECT path, CAST('0x' || t AS INTEGER) AS b, count(*) AS n
  FROM toks WHERE regexp_full_match(t, '[0-9A-F]{2}') GROUP BY path, t
),
dirs AS (SELECT * FROM (VALUES ('train'), ('subtrain')) v(dir)),
per_dir AS (SELECT d.dir, p.b, sum(p.n) AS n FROM per p JOIN dump_files d USING (path) GROUP BY d.dir, p.b)
SELECT d.dir, printf('%02X', x) AS token, coalesce(p.n, 0)::BIGINT AS n
FROM dirs d CROSS JOIN range(0, 256) g(x) LEFT JOIN per_dir p ON p.dir = d.dir AND p.b = g.x
