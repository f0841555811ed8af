-- uses: score_threshold_table
SELECT score AS threshold, precision, recall,
       CASE WHEN precision + recall = 0 THEN 0.0
            ELSE 2.0 * precision * recall / (precision + recall) END AS f1
FROM score_threshold_table
