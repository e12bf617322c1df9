-- Documents and bytes per daily index.
SELECT index_name, count(*) AS docs,
       CAST(coalesce(sum(CAST(trunc(TRY_CAST(json_extract_string(source, '$.in_bytes') AS DECIMAL(38,18))) AS BIGINT)), 0) AS BIGINT) AS bytes
FROM flow_docs GROUP BY index_name
