-- uses: rule_scored_pairs
SELECT src_id, dst_id, label, prediction, score,
       CASE WHEN prediction = 1.0 AND label = 1.0 THEN 'tp'
            WHEN prediction = 1.0 AND label = 0.0 THEN 'fp'
            WHEN prediction = 0.0 AND label = 0.0 THEN 'tn'
            WHEN prediction = 0.0 AND label = 1.0 THEN 'fn' END AS outcome,
       (prediction = label) AS correct
FROM rule_scored_pairs WHERE label IS NOT NULL AND prediction IS NOT NULL
