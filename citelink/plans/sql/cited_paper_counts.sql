SELECT dst_id, count(*) AS harvest_rows, count(DISTINCT src_id) AS citing_papers,
       count(*) FILTER (WHERE src_id = dst_id) AS self_citations
FROM citations WHERE dst_id IS NOT NULL GROUP BY dst_id
