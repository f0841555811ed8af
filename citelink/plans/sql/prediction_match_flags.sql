-- uses: rule_scored_pairs
SELECT CAST(round(prediction) AS FLOAT) AS prediction, label,
       CAST(CASE WHEN CAST(round(prediction) AS FLOAT) = label THEN 1 ELSE 0 END AS INTEGER) AS equal
FROM rule_scored_pairs
