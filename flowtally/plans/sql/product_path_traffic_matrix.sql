-- Flows, packets and bytes per (source path, destination path).
WITH d AS (
  SELECT json_extract_string(source, '$.src_product_path') AS src_product_path,
         json_extract_string(source, '$.dst_product_path') AS dst_product_path,
         CAST(trunc(TRY_CAST(json_extract_string(source, '$.in_pkts') AS DECIMAL(38,18))) AS BIGINT) AS in_pkts,
         CAST(trunc(TRY_CAST(json_extract_string(source, '$.in_bytes') AS DECIMAL(38,18))) AS BIGINT) AS in_bytes
  FROM flow_docs)
SELECT src_product_path, dst_product_path, count(*) AS flows,
       CAST(coalesce(sum(in_pkts), 0) AS BIGINT) AS packets, CAST(coalesce(sum(in_bytes), 0) AS BIGINT) AS bytes
FROM d GROUP BY src_product_path, dst_product_path
