-- uses: positive_downsample_by_key
SELECT DISTINCT src_id, dst_id, label, cosine FROM positive_downsample_by_key
