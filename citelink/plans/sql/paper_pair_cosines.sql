-- uses: paper_documents, paper_word_weights
WITH weights AS (
    -- Every pair of distinct records sharing a term, compared in full; sums run in
    -- term order, as the jobs sum, so equal texts give equal bits.
    SELECT doc, term, weight FROM paper_word_weights WHERE weight <> 0
), norms AS (
    SELECT doc, sqrt(list_sum(list(weight * weight ORDER BY term))) AS norm FROM weights GROUP BY doc
), docs AS (
    SELECT d.doc, d.paper_id, n.norm FROM paper_documents d JOIN norms n USING (doc) WHERE n.norm > 0
), dots AS (
    SELECT a.doc AS adoc, b.doc AS bdoc, list_sum(list(a.weight * b.weight ORDER BY a.term)) AS dot
    FROM weights a JOIN weights b ON a.term = b.term AND a.doc <> b.doc
    GROUP BY ALL
)
SELECT da.paper_id, db.paper_id AS other_id,
       max(greatest(0.0, least(1.0, dots.dot / (da.norm * db.norm)))) AS cosine
FROM dots JOIN docs da ON da.doc = dots.adoc JOIN docs db ON db.doc = dots.bdoc
WHERE da.paper_id <> db.paper_id
GROUP BY ALL
