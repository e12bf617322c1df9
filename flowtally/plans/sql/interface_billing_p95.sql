-- Monthly 95th-percentile and peak rate per exporter interface and direction, over five-minute slots.
WITH d AS (
  SELECT json_extract_string(source, '$.host') AS host, json_extract_string(source, '$."@timestamp"') AS t,
         CAST(trunc(TRY_CAST(json_extract_string(source, '$.input_snmp') AS DECIMAL(38,18))) AS INTEGER) AS i,
         CAST(trunc(TRY_CAST(json_extract_string(source, '$.output_snmp') AS DECIMAL(38,18))) AS INTEGER) AS o,
         CAST(trunc(TRY_CAST(json_extract_string(source, '$.in_bytes') AS DECIMAL(38,18))) AS BIGINT) AS in_bytes
  FROM flow_docs),
e AS (SELECT *, CASE WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})')
                     THEN TRY_CAST(t AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS ts FROM d),
s AS (SELECT host, i AS interface, 'in' AS direction, ts, in_bytes FROM e
      UNION ALL SELECT host, o, 'out', ts, in_bytes FROM e),
slots AS (SELECT date_trunc('month', ts) AS m, host, interface, direction, floor(epoch(ts) / 300) AS slot,
                 coalesce(sum(in_bytes), 0) AS b
          FROM s WHERE host IS NOT NULL AND interface IS NOT NULL AND ts IS NOT NULL GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY m, host, interface, direction ORDER BY b DESC) AS r,
                  288 * day(last_day(m)) AS n FROM slots)
SELECT strftime(m, '%Y-%m') AS month, host, interface, direction, CAST(sum(b) AS BIGINT) AS bytes,
       CAST(max(b) * 8 / 300.0 AS DOUBLE) AS peak_bps,
       CAST(coalesce(max(b) FILTER (WHERE r = n - CAST(ceil(n * 19 / 20.0) AS BIGINT) + 1), 0) * 8 / 300.0 AS DOUBLE) AS p95_bps
FROM ranked GROUP BY m, host, interface, direction
