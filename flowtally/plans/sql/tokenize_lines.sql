-- One row per token of every log line, with its 0-based position.
WITH a AS (
  SELECT file_path, line_no,
         CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(value, ' '), ' ') END AS toks
  FROM log_lines)
SELECT file_path, line_no, CAST(i - 1 AS INTEGER) AS position, toks[i] AS word
FROM a, range(1, len(toks) + 1) AS r(i)
