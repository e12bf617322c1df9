-- Every person's name with age plus one.
WITH people AS (
  SELECT TRY_CAST(json_extract(line, '$.age') AS BIGINT) AS age, json_extract_string(line, '$.name') AS name
  FROM people_lines WHERE json_valid(line) AND json_type(line) = 'OBJECT')
SELECT name, age + 1 AS age_plus_1 FROM people
