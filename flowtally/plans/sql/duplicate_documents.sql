-- Documents whose source text is stored more than once, with the id to keep.
WITH g AS (SELECT source, min(doc_id) AS keep_id, count(*) AS copies FROM flow_docs
           GROUP BY source HAVING count(*) >= 2)
SELECT d.doc_id, d.index_name, g.keep_id, g.copies FROM flow_docs d JOIN g USING (source)
