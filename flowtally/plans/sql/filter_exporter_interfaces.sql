-- Documents of two exporters on four input interfaces.
WITH d AS (
  SELECT doc_id, index_name, json_extract_string(source, '$.host') AS host,
         CAST(trunc(TRY_CAST(json_extract_string(source, '$.input_snmp') AS DECIMAL(38,18))) AS INTEGER) AS input_snmp
  FROM flow_docs)
SELECT doc_id, index_name, host, input_snmp FROM d
WHERE host IN ('198.51.100.180', '198.51.100.181') AND input_snmp IN (25, 26, 49, 50)
