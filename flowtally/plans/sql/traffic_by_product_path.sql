-- Flows, packets and bytes per product path, on each side of the flow.
WITH d AS (
  SELECT json_extract_string(source, '$.src_product_path') AS sp,
         json_extract_string(source, '$.dst_product_path') AS dp,
         CAST(trunc(TRY_CAST(json_extract_string(source, '$.in_pkts') AS DECIMAL(38,18))) AS BIGINT) AS in_pkts,
         CAST(trunc(TRY_CAST(json_extract_string(source, '$.in_bytes') AS DECIMAL(38,18))) AS BIGINT) AS in_bytes
  FROM flow_docs),
s AS (SELECT 'src' AS side, sp AS product_path, in_pkts, in_bytes FROM d
      UNION ALL SELECT 'dst', dp, in_pkts, in_bytes FROM d)
SELECT side, product_path, count(*) AS flows, CAST(coalesce(sum(in_pkts), 0) AS BIGINT) AS packets,
       CAST(coalesce(sum(in_bytes), 0) AS BIGINT) AS bytes
FROM s GROUP BY side, product_path
