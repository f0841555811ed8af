WITH c AS (
    SELECT src_id, dst_id, count(*) AS harvests FROM citations WHERE dst_id IS NOT NULL GROUP BY ALL
)
SELECT p.src_id, p.dst_id, p.label, c.harvests IS NOT NULL AS in_citations,
       CAST(coalesce(c.harvests, 0) AS BIGINT) AS harvests
FROM pair_labels p LEFT JOIN c ON c.src_id = p.src_id AND c.dst_id = p.dst_id
