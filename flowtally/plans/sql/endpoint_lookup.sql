-- Every distinct endpoint of decodable messages with its lookup outcome and path.
WITH u AS (SELECT DISTINCT topic, kafka_partition, msg_offset, value, kafka_ts FROM flow_messages),
o AS (SELECT *, CASE WHEN value IS NOT NULL AND json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END AS is_object
      FROM u),
t AS (SELECT *,
        CASE WHEN is_object AND regexp_full_match(json_extract_string(value, '$."@timestamp"'), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})')
             THEN TRY_CAST(json_extract_string(value, '$."@timestamp"') AS TIMESTAMPTZ) END AS ts,
        CASE WHEN is_object THEN ((json_extract(value, '$.version') IS NULL OR json_type(json_extract(value, '$.version')) = 'NULL' OR json_extract_string(value, '$.version') = '' OR TRY_CAST(trunc(TRY_CAST(json_extract_string(value, '$.version') AS DECIMAL(38,18))) AS INTEGER) IS NOT NULL)
           AND (json_extract(value, '$.flow_seq_num') IS NULL OR json_type(json_extract(value, '$.flow_seq_num')) = 'NULL' OR json_extract_string(value, '$.flow_seq_num') = '' OR TRY_CAST(trunc(TRY_CAST(json_extract_string(value, '$.flow_seq_num') AS DECIMAL(38,18))) AS BIGINT) IS NOT NULL)
           AND (json_extract(value, '$.engine_type') IS NULL OR json_type(json_extract(value, '$.engine_type')) = 'NULL' OR json_extract_string(value, '$.engine_type') = '' OR TRY_CAST(trunc(TRY_CAST(json_extract_string(value, '$.engine_type') AS DECIMAL(38,18))) AS INTEGER) IS NOT NULL)
           AND (json_extract(value, '$.engine_id') IS NULL OR json_type(json_extract(value, '$.engine_id')) = 'NULL' OR json_extract_string(value, '$.engine_id') = '' OR TRY_CAST(trunc(TRY_CAST(json_extract_string(value, '$.engine_id') AS DECIMAL(38,18))) AS INTEGER) IS NOT NULL)
           AND (json_extract(value, '$.sampling_algorithm') IS NULL OR json_type(json_extract(value, '$.sampling_algorithm')) = 'NULL' OR json_extract_string(value, '$.sampling_algorithm') = '' OR TRY_CAST(trunc(TRY_CAST(json_extract_string(value, '$.sampling_algorithm') AS DECIMAL(38,18))) AS INTEGER) IS NOT NULL)
           AND (json_extract(value, '$.sampling_interval') IS NULL OR json_type(json_extract(value, '$.sampling_interval')) = 'NULL' OR json_extract_string(value, '$.sampling_interval') = '' OR TRY_CAST(trunc(TRY_CAST(json_extract_string(value, '$.sampling_interval') AS DECIMAL(38,18))) AS INTEGER) IS NOT NULL)
           AND (json_extract(value, '$.flow_records') IS NULL OR json_type(json_extract(value, '$.flow_records')) = 'NULL' OR json_extract_string(value, '$.flow_records') = '' OR TRY_CAST(trunc(TRY_CAST(json_extract_string(value, '$.flow_records') AS DECIMAL(38,18))) AS INTEGER) IS NOT NULL)
           AND (json_extract(value, '$.input_snmp') IS NULL OR json_type(json_extract(value, '$.input_snmp')) = 'NULL' OR json_extract_string(value, '$.input_snmp') = '' OR TRY_CAST(trunc(TRY_CAST(json_extract_string(value, '$.input_snmp') AS DECIMAL(38,18))) AS INTEGER) IS NOT NULL)
           AND (json_extract(value, '$.output_snmp') IS NULL OR json_type(json_extract(value, '$.output_snmp')) = 'NULL' OR json_extract_string(value, '$.output_snmp') = '' OR TRY_CAST(trunc(TRY_CAST(json_extract_string(value, '$.output_snmp') AS DECIMAL(38,18))) AS INTEGER) IS NOT NULL)
           AND (json_extract(value, '$.in_pkts') IS NULL OR json_type(json_extract(value, '$.in_pkts')) = 'NULL' OR json_extract_string(value, '$.in_pkts') = '' OR TRY_CAST(trunc(TRY_CAST(json_extract_string(value, '$.in_pkts') AS DECIMAL(38,18))) AS INTEGER) IS NOT NULL)
           AND (json_extract(value, '$.in_bytes') IS NULL OR json_type(json_extract(value, '$.in_bytes')) = 'NULL' OR json_extract_string(value, '$.in_bytes') = '' OR TRY_CAST(trunc(TRY_CAST(json_extract_string(value, '$.in_bytes') AS DECIMAL(38,18))) AS INTEGER) IS NOT NULL)
           AND (json_extract(value, '$.l4_src_port') IS NULL OR json_type(json_extract(value, '$.l4_src_port')) = 'NULL' OR json_extract_string(value, '$.l4_src_port') = '' OR TRY_CAST(trunc(TRY_CAST(json_extract_string(value, '$.l4_src_port') AS DECIMAL(38,18))) AS INTEGER) IS NOT NULL)
           AND (json_extract(value, '$.l4_dst_port') IS NULL OR json_type(json_extract(value, '$.l4_dst_port')) = 'NULL' OR json_extract_string(value, '$.l4_dst_port') = '' OR TRY_CAST(trunc(TRY_CAST(json_extract_string(value, '$.l4_dst_port') AS DECIMAL(38,18))) AS INTEGER) IS NOT NULL)
           AND (json_extract(value, '$.tcp_flags') IS NULL OR json_type(json_extract(value, '$.tcp_flags')) = 'NULL' OR json_extract_string(value, '$.tcp_flags') = '' OR TRY_CAST(trunc(TRY_CAST(json_extract_string(value, '$.tcp_flags') AS DECIMAL(38,18))) AS INTEGER) IS NOT NULL)
           AND (json_extract(value, '$.protocol') IS NULL OR json_type(json_extract(value, '$.protocol')) = 'NULL' OR json_extract_string(value, '$.protocol') = '' OR TRY_CAST(trunc(TRY_CAST(json_extract_string(value, '$.protocol') AS DECIMAL(38,18))) AS INTEGER) IS NOT NULL)
           AND (json_extract(value, '$.src_tos') IS NULL OR json_type(json_extract(value, '$.src_tos')) = 'NULL' OR json_extract_string(value, '$.src_tos') = '' OR TRY_CAST(trunc(TRY_CAST(json_extract_string(value, '$.src_tos') AS DECIMAL(38,18))) AS INTEGER) IS NOT NULL)
           AND (json_extract(value, '$.src_as') IS NULL OR json_type(json_extract(value, '$.src_as')) = 'NULL' OR json_extract_string(value, '$.src_as') = '' OR TRY_CAST(trunc(TRY_CAST(json_extract_string(value, '$.src_as') AS DECIMAL(38,18))) AS INTEGER) IS NOT NULL)
           AND (json_extract(value, '$.dst_as') IS NULL OR json_type(json_extract(value, '$.dst_as')) = 'NULL' OR json_extract_string(value, '$.dst_as') = '' OR TRY_CAST(trunc(TRY_CAST(json_extract_string(value, '$.dst_as') AS DECIMAL(38,18))) AS INTEGER) IS NOT NULL)
           AND (json_extract(value, '$.src_mask') IS NULL OR json_type(json_extract(value, '$.src_mask')) = 'NULL' OR json_extract_string(value, '$.src_mask') = '' OR TRY_CAST(trunc(TRY_CAST(json_extract_string(value, '$.src_mask') AS DECIMAL(38,18))) AS INTEGER) IS NOT NULL)
           AND (json_extract(value, '$.dst_mask') IS NULL OR json_type(json_extract(value, '$.dst_mask')) = 'NULL' OR json_extract_string(value, '$.dst_mask') = '' OR TRY_CAST(trunc(TRY_CAST(json_extract_string(value, '$.dst_mask') AS DECIMAL(38,18))) AS INTEGER) IS NOT NULL)) END AS ints_ok
      FROM o),
m AS (SELECT *, CASE WHEN value IS NULL THEN 'null_value' WHEN NOT is_object THEN 'malformed_json'
                     WHEN NOT ints_ok THEN 'bad_integer' WHEN ts IS NULL THEN 'bad_timestamp' END AS reason
      FROM t),
r AS (SELECT ip, min(pdb) AS pdb FROM ip_port_pdb WHERE ip IS NOT NULL GROUP BY ip),
e AS (SELECT json_extract_string(value, '$.ipv4_src_addr') AS address, TRY_CAST(trunc(TRY_CAST(json_extract_string(value, '$.l4_src_port') AS DECIMAL(38,18))) AS INTEGER) AS port FROM m WHERE is_object AND ints_ok
      UNION SELECT json_extract_string(value, '$.ipv4_dst_addr'), TRY_CAST(trunc(TRY_CAST(json_extract_string(value, '$.l4_dst_port') AS DECIMAL(38,18))) AS INTEGER) FROM m WHERE is_object AND ints_ok)
SELECT address, port,
       CASE WHEN s.ip IS NOT NULL THEN 'specific' WHEN g.ip IS NOT NULL THEN 'address' ELSE 'none' END AS matched,
       CASE WHEN s.ip IS NOT NULL THEN s.pdb ELSE g.pdb END AS pdb
FROM e
LEFT JOIN r s ON s.ip = coalesce(address, 'null') || '_' || coalesce(CAST(port AS VARCHAR), 'null')
LEFT JOIN r g ON g.ip = address
