-- uses: labeled_pair_cosine, positive_downsample_by_key
SELECT 'before' AS stage, label, count(*) AS rows FROM labeled_pair_cosine GROUP BY label
UNION ALL
SELECT 'after', label, count(*) FROM positive_downsample_by_key GROUP BY label
