-- Flows, packets and bytes per exporter and input interface.
WITH d AS (
  SELECT json_extract_string(source, '$.host') AS host,
         CAST(trunc(TRY_CAST(json_extract_string(source, '$.input_snmp') AS DECIMAL(38,18))) AS INTEGER) AS input_snmp,
         CAST(trunc(TRY_CAST(json_extract_string(source, '$.in_pkts') AS DECIMAL(38,18))) AS BIGINT) AS in_pkts,
         CAST(trunc(TRY_CAST(json_extract_string(source, '$.in_bytes') AS DECIMAL(38,18))) AS BIGINT) AS in_bytes
  FROM flow_docs)
SELECT host, input_snmp, count(*) AS flows, CAST(coalesce(sum(in_pkts), 0) AS BIGINT) AS packets,
       CAST(coalesce(sum(in_bytes), 0) AS BIGINT) AS bytes
FROM d GROUP BY host, input_snmp
