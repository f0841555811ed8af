-- uses: labeled_pair_cosine
SELECT src_id, dst_id, label, [CAST(src_id AS DOUBLE), CAST(dst_id AS DOUBLE), cosine] AS features
FROM labeled_pair_cosine
