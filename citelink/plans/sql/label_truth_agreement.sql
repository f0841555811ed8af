-- uses: pair_truth_overlap
SELECT CAST(CASE WHEN label IS NULL OR isnan(label) THEN 0 ELSE label END AS DOUBLE) AS label_filled,
       in_citations, count(*) AS pairs,
       count(DISTINCT {'s': src_id, 'd': dst_id}) AS distinct_pairs,
       count(*) / (SELECT count(*) FROM pair_labels) AS share
FROM pair_truth_overlap GROUP BY 1, 2
