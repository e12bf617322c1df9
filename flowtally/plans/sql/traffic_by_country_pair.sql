-- Flows and bytes per (source country, destination country) tag.
WITH d AS (
  SELECT json_extract_string(source, '$.src_country_code2') AS src_country_code2,
         json_extract_string(source, '$.dst_country_code2') AS dst_country_code2,
         CAST(trunc(TRY_CAST(json_extract_string(source, '$.in_bytes') AS DECIMAL(38,18))) AS BIGINT) AS in_bytes
  FROM flow_docs)
SELECT src_country_code2, dst_country_code2, count(*) AS flows, CAST(coalesce(sum(in_bytes), 0) AS BIGINT) AS bytes
FROM d GROUP BY src_country_code2, dst_country_code2
