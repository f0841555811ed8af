WITH ids AS (SELECT DISTINCT paper_id FROM papers)
SELECT 'null_label' AS problem, count(*) FILTER (WHERE label IS NULL) AS rows FROM pair_labels
UNION ALL SELECT 'nan_label', count(*) FILTER (WHERE isnan(label)) FROM pair_labels
UNION ALL SELECT 'other_label', count(*) FILTER (WHERE label IS NOT NULL AND NOT isnan(label) AND label NOT IN (0.0, 1.0)) FROM pair_labels
UNION ALL SELECT 'null_dst', count(*) FILTER (WHERE dst_id IS NULL) FROM pair_labels
UNION ALL SELECT 'self_pair', count(*) FILTER (WHERE src_id = dst_id) FROM pair_labels
UNION ALL SELECT 'unknown_src', count(*) FROM pair_labels WHERE src_id IS NOT NULL AND src_id NOT IN (SELECT paper_id FROM ids)
UNION ALL SELECT 'unknown_dst', count(*) FROM pair_labels WHERE dst_id IS NOT NULL AND dst_id NOT IN (SELECT paper_id FROM ids)
UNION ALL SELECT 'repeat_row', (SELECT count(*) FROM pair_labels) - (SELECT count(*) FROM (SELECT DISTINCT src_id, dst_id, CASE WHEN isnan(label) THEN 'NaN' ELSE CAST(label AS VARCHAR) END FROM pair_labels))
UNION ALL SELECT 'both_labels', count(*) FROM (
    SELECT src_id, dst_id FROM pair_labels WHERE dst_id IS NOT NULL AND label IN (0.0, 1.0)
    GROUP BY ALL HAVING count(*) FILTER (WHERE label = 1.0) > 0 AND count(*) FILTER (WHERE label = 0.0) > 0)
