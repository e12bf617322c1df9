-- The twenty (source, destination) pairs with the most bytes.
WITH d AS (
  SELECT json_extract_string(source, '$.ipv4_src_addr') AS src,
         json_extract_string(source, '$.ipv4_dst_addr') AS dst,
         CAST(trunc(TRY_CAST(json_extract_string(source, '$.in_bytes') AS DECIMAL(38,18))) AS BIGINT) AS in_bytes
  FROM flow_docs),
t AS (SELECT src, dst, count(*) AS flows, CAST(coalesce(sum(in_bytes), 0) AS BIGINT) AS bytes
      FROM d WHERE src IS NOT NULL AND dst IS NOT NULL GROUP BY src, dst)
SELECT CAST(row_number() OVER (ORDER BY bytes DESC, src, dst) AS INTEGER) AS rank, src, dst, flows, bytes
FROM t ORDER BY bytes DESC, src, dst LIMIT 20
