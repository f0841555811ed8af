WITH edges AS (
  SELECT DISTINCT src_id, dst_id FROM citations
  WHERE src_id <> dst_id AND src_id IN (SELECT paper_id FROM papers) AND dst_id IN (SELECT paper_id FROM papers)
),
cited AS (SELECT dst_id, count(*) AS n FROM edges GROUP BY 1),
pairs AS (
  SELECT a.dst_id AS paper_id, b.dst_id AS other_id, count(*) AS citing_both
  FROM edges a JOIN edges b ON a.src_id = b.src_id AND a.dst_id <> b.dst_id GROUP BY 1, 2
),
ranked AS (
  SELECT p.paper_id, p.other_id, p.citing_both, p.citing_both / (x.n + y.n - p.citing_both) AS overlap
  FROM pairs p JOIN cited x ON x.dst_id = p.paper_id JOIN cited y ON y.dst_id = p.other_id
)
SELECT paper_id, CAST(row_number() OVER (PARTITION BY paper_id ORDER BY overlap DESC, other_id) AS INTEGER) AS rank, other_id, citing_both, overlap
FROM ranked QUALIFY rank <= 10
