-- uses: training_rows
SELECT src_id, dst_id, label, cosine,
       CASE WHEN ('0x' || substr(md5(concat_ws(':', 'holdout', CAST(src_id AS VARCHAR), CAST(dst_id AS VARCHAR))), 1, 8))::BIGINT / 4294967296.0 < 0.2
            THEN 'test' ELSE 'train' END AS split
FROM training_rows
