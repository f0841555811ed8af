-- uses: score_threshold_table
WITH pts AS (
    SELECT fpr, tpr,
           lag(fpr, 1, 0.0) OVER (ORDER BY score DESC) AS fpr0,
           lag(tpr, 1, 0.0) OVER (ORDER BY score DESC) AS tpr0,
           row_number() OVER (ORDER BY score ASC) AS from_bottom
    FROM score_threshold_table
)
SELECT CAST(sum((fpr - fpr0) * (tpr + tpr0) / 2.0)
            + coalesce(max(CASE WHEN from_bottom = 1 THEN (1.0 - fpr) * (tpr + 1.0) / 2.0 END), 0.0)
       AS DOUBLE) AS roc_auc
FROM pts
