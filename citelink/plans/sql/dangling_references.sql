SELECT 'pair_labels' AS source_table, 'src' AS side, src_id AS paper_id, count(*) AS rows
FROM pair_labels WHERE src_id IS NOT NULL AND src_id NOT IN (SELECT paper_id FROM papers) GROUP BY src_id
UNION ALL
SELECT 'pair_labels', 'dst', dst_id, count(*)
FROM pair_labels WHERE dst_id IS NOT NULL AND dst_id NOT IN (SELECT paper_id FROM papers) GROUP BY dst_id
UNION ALL
SELECT 'citations', 'src', src_id, count(*)
FROM citations WHERE src_id IS NOT NULL AND src_id NOT IN (SELECT paper_id FROM papers) GROUP BY src_id
UNION ALL
SELECT 'citations', 'dst', dst_id, count(*)
FROM citations WHERE dst_id IS NOT NULL AND dst_id NOT IN (SELECT paper_id FROM papers) GROUP BY dst_id
