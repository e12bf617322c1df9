-- Flows and bytes per autonomous-system tag, on each side of the flow.
WITH d AS (
  SELECT json_extract_string(source, '$.src_asn') AS sa, json_extract_string(source, '$.dst_asn') AS da,
         CAST(trunc(TRY_CAST(json_extract_string(source, '$.in_bytes') AS DECIMAL(38,18))) AS BIGINT) AS in_bytes
  FROM flow_docs),
s AS (SELECT 'src' AS side, sa AS asn, in_bytes FROM d UNION ALL SELECT 'dst', da, in_bytes FROM d)
SELECT side, asn, count(*) AS flows, CAST(coalesce(sum(in_bytes), 0) AS BIGINT) AS bytes
FROM s GROUP BY side, asn
