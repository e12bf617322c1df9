-- One row per lookup key: its smallest non-null path and its row count.
SELECT ip, min(pdb) AS pdb, count(*) AS n_rows FROM ip_port_pdb WHERE ip IS NOT NULL GROUP BY ip
