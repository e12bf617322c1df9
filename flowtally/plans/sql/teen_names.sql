-- Names of people aged 13 to 19.
WITH people AS (
  SELECT TRY_CAST(json_extract(line, '$.age') AS BIGINT) AS age, json_extract_string(line, '$.name') AS name
  FROM people_lines WHERE json_valid(line) AND json_type(line) = 'OBJECT')
SELECT name FROM people WHERE age >= 13 AND age <= 19
