-- uses: labeled_pair_cosine
SELECT src_id, dst_id, label, cosine FROM labeled_pair_cosine
WHERE label = 0.0
   OR (label = 1.0 AND ('0x' || substr(md5(concat_ws(':', '36', CAST(src_id AS VARCHAR), CAST(dst_id AS VARCHAR))), 1, 8))::BIGINT / 4294967296.0 < 0.836)
