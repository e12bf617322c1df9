-- The ten addresses credited with the most bytes over all documents.
WITH d AS (
  SELECT CAST(trunc(TRY_CAST(json_extract_string(source, '$.in_bytes') AS DECIMAL(38,18))) AS BIGINT) AS in_bytes,
         json_extract_string(source, '$.ipv4_src_addr') AS src,
         json_extract_string(source, '$.ipv4_dst_addr') AS dst
  FROM flow_docs),
c AS (SELECT src AS ip, in_bytes // 2 AS b FROM d WHERE in_bytes IS NOT NULL
      UNION ALL SELECT dst, in_bytes // 2 FROM d WHERE in_bytes IS NOT NULL),
t AS (SELECT ip, CAST(sum(b) AS BIGINT) AS bytes FROM c WHERE ip IS NOT NULL GROUP BY ip)
SELECT CAST(row_number() OVER (ORDER BY bytes DESC, ip ASC) AS INTEGER) AS rank, ip, bytes
FROM t ORDER BY bytes DESC, ip ASC LIMIT 10
