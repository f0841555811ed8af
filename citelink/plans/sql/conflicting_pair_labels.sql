SELECT src_id, dst_id,
       count(*) FILTER (WHERE label = 1.0) AS positives,
       count(*) FILTER (WHERE label = 0.0) AS negatives
FROM pair_labels
WHERE dst_id IS NOT NULL AND label IN (0.0, 1.0)
GROUP BY src_id, dst_id
HAVING count(*) FILTER (WHERE label = 1.0) > 0 AND count(*) FILTER (WHERE label = 0.0) > 0
