SELECT dst_id,
       rank() OVER (ORDER BY count(*) DESC) AS rank,
       count(*) AS harvest_rows,
       count(*)::DOUBLE / (SELECT count(*) FROM citations) AS share
FROM citations
WHERE dst_id IS NOT NULL
GROUP BY dst_id
