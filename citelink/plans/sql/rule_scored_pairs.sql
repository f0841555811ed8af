-- uses: labeled_pair_cosine
SELECT src_id, dst_id, label, cosine, round(cosine, 6) AS score,
       CAST(CASE WHEN round(cosine, 6) > 0.01 THEN 1 ELSE 0 END AS DOUBLE) AS prediction
FROM labeled_pair_cosine
