-- Path and byte size of every stored file.
SELECT path, CAST(octet_length(content) AS BIGINT) AS length FROM file_blobs
