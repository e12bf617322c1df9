-- Flows and bytes per UTC day and first product-path segment, on each side of the flow.
WITH d AS (
  SELECT json_extract_string(source, '$."@timestamp"') AS t,
         json_extract_string(source, '$.src_product_path') AS src,
         json_extract_string(source, '$.dst_product_path') AS dst,
         CAST(trunc(TRY_CAST(json_extract_string(source, '$.in_bytes') AS DECIMAL(38,18))) AS BIGINT) AS in_bytes
  FROM flow_docs),
e AS (SELECT *, CASE WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})')
                     THEN CAST(TRY_CAST(t AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS DATE) END AS day FROM d),
s AS (SELECT day, 'src' AS side, split_part(src, '/', 1) AS area, in_bytes FROM e
      UNION ALL SELECT day, 'dst', split_part(dst, '/', 1), in_bytes FROM e)
SELECT day, side, area, count(*) AS flows, CAST(coalesce(sum(in_bytes), 0) AS BIGINT) AS bytes
FROM s GROUP BY day, side, area
