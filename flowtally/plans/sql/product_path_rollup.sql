-- Flows and bytes per source product-path prefix (levels split at '/').
WITH d AS (
  SELECT json_extract_string(source, '$.src_product_path') AS p,
         CAST(trunc(TRY_CAST(json_extract_string(source, '$.in_bytes') AS DECIMAL(38,18))) AS BIGINT) AS in_bytes
  FROM flow_docs),
parts AS (SELECT string_split(p, '/') AS segs, in_bytes FROM d WHERE p IS NOT NULL),
lv AS (SELECT CAST(l AS INTEGER) AS level, array_to_string(segs[1:l], '/') AS prefix, in_bytes
       FROM parts, range(1, len(segs) + 1) AS r(l))
SELECT level, prefix, count(*) AS flows, CAST(coalesce(sum(in_bytes), 0) AS BIGINT) AS bytes
FROM lv GROUP BY level, prefix
