SELECT src_id, dst_id, CAST(CASE WHEN label IS NULL OR isnan(label) THEN 0 ELSE label END AS DOUBLE) AS label
FROM pair_labels
