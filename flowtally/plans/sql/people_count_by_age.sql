-- People per age, the null age included.
WITH people AS (
  SELECT TRY_CAST(json_extract(line, '$.age') AS BIGINT) AS age, json_extract_string(line, '$.name') AS name
  FROM people_lines WHERE json_valid(line) AND json_type(line) = 'OBJECT')
SELECT age, count(*) AS n FROM people GROUP BY age
