SELECT a.doc_id AS a, b.doc_id AS b
FROM document_shingles a JOIN document_shingles b USING (shingle)
GROUP BY a.doc_id, b.doc_id, a.size, b.size
HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
