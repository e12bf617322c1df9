-- Final running token counts of the log line stream: the same as the batch word count.
WITH t AS (
  SELECT unnest(CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim(value, ' '), ' ') END) AS word
  FROM log_lines)
SELECT word, count(*) AS n FROM t GROUP BY word
