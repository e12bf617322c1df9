-- Lookup keys holding two or more distinct paths, a null path counting as one.
SELECT ip, count(*) AS n_rows,
       coalesce(list_sort(list_distinct(list(pdb) FILTER (WHERE pdb IS NOT NULL))), []::VARCHAR[]) AS pdbs,
       bool_or(pdb IS NULL) AS has_null
FROM ip_port_pdb WHERE ip IS NOT NULL GROUP BY ip
HAVING count(DISTINCT pdb) + max(CASE WHEN pdb IS NULL THEN 1 ELSE 0 END) >= 2
