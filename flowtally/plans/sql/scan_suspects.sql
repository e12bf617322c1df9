-- Sources with at least 20 distinct destinations.
WITH d AS (
  SELECT json_extract_string(source, '$.ipv4_src_addr') AS src,
         json_extract_string(source, '$.ipv4_dst_addr') AS dst
  FROM flow_docs)
SELECT src AS ip, count(DISTINCT dst) AS peers, count(*) AS flows
FROM d WHERE src IS NOT NULL AND dst IS NOT NULL
GROUP BY src HAVING count(DISTINCT dst) >= 20
