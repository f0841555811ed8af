-- uses: paper_documents, paper_word_weights
WITH norms AS (
    SELECT d.doc, coalesce(sqrt(list_sum(list(w.weight * w.weight ORDER BY w.term))), 0.0) AS norm
    FROM paper_documents d LEFT JOIN paper_word_weights w USING (doc) GROUP BY d.doc
), rows_ AS (
    SELECT c.src_id, c.dst_id, c.harvested_at, s.doc AS sdoc, t.doc AS ddoc
    FROM citations c JOIN paper_documents s ON s.paper_id = c.src_id
    JOIN paper_documents t ON t.paper_id = c.dst_id
), dots AS (
    SELECT a.doc AS sdoc, b.doc AS ddoc, list_sum(list(a.weight * b.weight ORDER BY a.term)) AS dot
    FROM (SELECT DISTINCT sdoc, ddoc FROM rows_) q
    JOIN paper_word_weights a ON a.doc = q.sdoc
    JOIN paper_word_weights b ON b.doc = q.ddoc AND b.term = a.term
    GROUP BY ALL
)
SELECT r.src_id, r.dst_id, r.harvested_at,
       CASE WHEN ns.norm = 0 OR nd.norm = 0 THEN 0.0
            ELSE greatest(0.0, least(1.0, coalesce(dots.dot, 0.0) / (ns.norm * nd.norm))) END AS cosine
FROM rows_ r JOIN norms ns ON ns.doc = r.sdoc JOIN norms nd ON nd.doc = r.ddoc
LEFT JOIN dots ON dots.sdoc = r.sdoc AND dots.ddoc = r.ddoc
