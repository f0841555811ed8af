-- uses: training_rows
SELECT src_id, dst_id, label, cosine,
       CAST(floor(('0x' || substr(md5(concat_ws(':', 'fold', CAST(src_id AS VARCHAR), CAST(dst_id AS VARCHAR))), 1, 8))::BIGINT / 4294967296.0 * 3) AS INTEGER) AS fold
FROM training_rows
