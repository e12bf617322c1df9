-- Occurrences of each token per log file.
WITH t AS (
  SELECT file_path,
         unnest(CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim(value, ' '), ' ') END) AS word
  FROM log_lines)
SELECT file_path, word, count(*) AS n FROM t GROUP BY file_path, word
