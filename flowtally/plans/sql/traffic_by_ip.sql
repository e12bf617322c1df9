-- Bytes per address over documents of two exporters on four interfaces:
-- half of in_bytes (truncated toward zero) to each endpoint.
WITH d AS (
  SELECT json_extract_string(source, '$.host') AS host,
         CAST(trunc(TRY_CAST(json_extract_string(source, '$.input_snmp') AS DECIMAL(38,18))) AS BIGINT) AS input_snmp,
         CAST(trunc(TRY_CAST(json_extract_string(source, '$.in_bytes') AS DECIMAL(38,18))) AS BIGINT) AS in_bytes,
         json_extract_string(source, '$.ipv4_src_addr') AS src,
         json_extract_string(source, '$.ipv4_dst_addr') AS dst
  FROM flow_docs),
f AS (SELECT * FROM d WHERE host IN ('198.51.100.180', '198.51.100.181')
      AND input_snmp IN (25, 26, 49, 50) AND in_bytes IS NOT NULL)
SELECT ip, CAST(sum(b) AS BIGINT) AS bytes
FROM (SELECT src AS ip, in_bytes // 2 AS b FROM f UNION ALL SELECT dst, in_bytes // 2 FROM f)
GROUP BY ip
