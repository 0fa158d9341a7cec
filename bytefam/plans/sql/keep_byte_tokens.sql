-- The valid byte tokens among the pieces of train lines.
WITH lines AS (
  SELECT path, line_no, regexp_replace(any_value(line), chr(13) || '$', '') AS line
  FROM dump_lines WHERE starts_with(path, 'train/') GROUP BY path, line_no
),
toks AS (
  SELECT regexp_replace(regexp_replace(path, '^.*/', ''), '\.bytes$', '') AS id, line_no,
         string_split(line, ' ') AS p FROM lines
)
SELECT * FROM (SELECT id, line_no, unnest(range(0, len(p)))::INTEGER AS pos, unnest(p) AS token FROM toks)
WHERE regexp_full_match(token, '[0-9A-F]{2}')
