-- Token counts rendered as '(word,n)' lines.
WITH t AS (
  SELECT unnest(CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim(value, ' '), ' ') END) AS word
  FROM log_lines)
SELECT '(' || word || ',' || CAST(count(*) AS VARCHAR) || ')' AS value FROM t GROUP BY word
