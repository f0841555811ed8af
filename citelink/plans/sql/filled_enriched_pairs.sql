-- uses: enriched_training_pairs
SELECT CAST(CASE WHEN label IS NULL OR isnan(label) THEN 0 ELSE label END AS DOUBLE) AS label,
       src_id, src_pub_year, src_title, src_authors, dst_id, dst_pub_year, dst_title, dst_authors
FROM enriched_training_pairs
