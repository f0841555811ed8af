-- uses: paper_documents, paper_word_weights
WITH papers_doc AS (
    -- Sums below run in term order, as the jobs sum, so equal texts give equal bits.
    SELECT d.doc, d.paper_id FROM papers p JOIN paper_documents d
      ON d.paper_id = p.paper_id AND d.pub_year IS NOT DISTINCT FROM p.pub_year
     AND d.title IS NOT DISTINCT FROM p.title AND d.authors IS NOT DISTINCT FROM p.authors
     AND d.journal IS NOT DISTINCT FROM p.journal AND d.abstract IS NOT DISTINCT FROM p.abstract
), norms AS (
    SELECT d.doc, coalesce(sqrt(list_sum(list(w.weight * w.weight ORDER BY w.term))), 0.0) AS norm
    FROM paper_documents d LEFT JOIN paper_word_weights w USING (doc) GROUP BY d.doc
), rows_ AS (
    SELECT p.src_id, p.dst_id,
           CASE WHEN p.label IS NULL OR isnan(p.label) THEN 0.0 ELSE p.label END AS label,
           s.doc AS sdoc, t.doc AS ddoc
    FROM pair_labels p JOIN papers_doc s ON s.paper_id = p.src_id
    JOIN papers_doc t ON t.paper_id = p.dst_id
), dots AS (
    SELECT a.doc AS sdoc, b.doc AS ddoc, list_sum(list(a.weight * b.weight ORDER BY a.term)) AS dot
    FROM (SELECT DISTINCT sdoc, ddoc FROM rows_) q
    JOIN paper_word_weights a ON a.doc = q.sdoc
    JOIN paper_word_weights b ON b.doc = q.ddoc AND b.term = a.term
    GROUP BY ALL
)
SELECT r.src_id, r.dst_id, CAST(r.label AS DOUBLE) AS label,
       CASE WHEN ns.norm = 0 OR nd.norm = 0 THEN 0.0
            ELSE greatest(0.0, least(1.0, coalesce(dots.dot, 0.0) / (ns.norm * nd.norm))) END AS cosine
FROM rows_ r JOIN norms ns ON ns.doc = r.sdoc JOIN norms nd ON nd.doc = r.ddoc
LEFT JOIN dots ON dots.sdoc = r.sdoc AND dots.ddoc = r.ddoc
