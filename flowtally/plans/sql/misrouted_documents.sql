-- Documents whose index is not the UTC day of their own @timestamp (or whose time does not parse).
WITH d AS (
  SELECT doc_id, index_name, json_extract_string(source, '$."@timestamp"') AS s FROM flow_docs),
t AS (
  SELECT doc_id, index_name,
         CASE WHEN regexp_full_match(s, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})')
              THEN TRY_CAST(s AS TIMESTAMPTZ) END AS ts
  FROM d),
e AS (SELECT doc_id, index_name, 'flows-' || strftime(timezone('UTC', ts), '%Y.%m.%d') AS expected_index FROM t)
SELECT doc_id, index_name, expected_index FROM e WHERE expected_index IS NULL OR expected_index <> index_name
