-- Valid occurrences of each byte token over all train lines.
WITH lines AS (
  SELECT path, line_no, regexp_replace(any_value(line), chr(13) || '$', '') AS line
  FROM dump_lines WHERE starts_with(path, 'train/') GROUP BY path, line_no
),
toks AS (SELECT path, unnest(string_split(line, ' ')) AS t FROM lines),
per AS (
  SELECT path, CAST('0x' || t AS INTEGER) AS b, count(*) AS n
  FROM toks WHERE regexp_full_match(t, '[0-9A-F]{2}') GROUP BY path, t
),
tot AS (SELECT b, sum(n) AS n FROM per GROUP BY b)
SELECT printf('%02X', x) AS token, coalesce(t.n, 0)::BIGINT AS n FROM range(0, 256) g(x) LEFT JOIN tot t ON t.b = g.x
