-- Coordinates delivered more than once, and values re-exported at several coordinates.
WITH u AS (SELECT DISTINCT topic, kafka_partition, msg_offset, value FROM flow_messages),
r AS (SELECT value, count(*) AS copies,
             min(struct_pack(t := topic, p := kafka_partition, o := msg_offset)) AS first
      FROM u WHERE value IS NOT NULL GROUP BY value HAVING count(*) >= 2)
SELECT 'redelivered' AS kind, topic, kafka_partition, msg_offset, count(*) AS copies
FROM flow_messages GROUP BY topic, kafka_partition, msg_offset HAVING count(*) >= 2
UNION ALL
SELECT 're_exported', first.t, first.p, first.o, copies FROM r
