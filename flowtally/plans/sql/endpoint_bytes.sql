-- Half of each document's bytes credited to its source and its destination.
WITH d AS (
  SELECT doc_id,
         CAST(trunc(TRY_CAST(json_extract_string(source, '$.in_bytes') AS DECIMAL(38,18))) AS BIGINT) AS in_bytes,
         json_extract_string(source, '$.ipv4_src_addr') AS src,
         json_extract_string(source, '$.ipv4_dst_addr') AS dst
  FROM flow_docs)
SELECT doc_id, 'src' AS side, src AS ip, in_bytes // 2 AS bytes FROM d WHERE in_bytes IS NOT NULL
UNION ALL
SELECT doc_id, 'dst', dst, in_bytes // 2 FROM d WHERE in_bytes IS NOT NULL
