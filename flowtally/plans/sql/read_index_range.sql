-- Raw documents of the indexes flows-2024.12.30 to flows-2025.01.02.
SELECT index_name, source AS value FROM flow_docs
WHERE index_name BETWEEN 'flows-2024.12.30' AND 'flows-2025.01.02'
