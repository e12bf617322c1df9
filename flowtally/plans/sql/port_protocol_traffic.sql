-- Flows and bytes per transport protocol and destination port.
WITH d AS (
  SELECT CAST(trunc(TRY_CAST(json_extract_string(source, '$.protocol') AS DECIMAL(38,18))) AS INTEGER) AS protocol,
         CAST(trunc(TRY_CAST(json_extract_string(source, '$.l4_dst_port') AS DECIMAL(38,18))) AS INTEGER) AS l4_dst_port,
         CAST(trunc(TRY_CAST(json_extract_string(source, '$.in_bytes') AS DECIMAL(38,18))) AS BIGINT) AS in_bytes
  FROM flow_docs)
SELECT protocol, l4_dst_port, count(*) AS flows, CAST(coalesce(sum(in_bytes), 0) AS BIGINT) AS bytes
FROM d GROUP BY protocol, l4_dst_port
