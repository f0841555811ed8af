-- uses: score_threshold_table
WITH pts AS (
    SELECT recall, precision,
           lag(recall, 1, 0.0) OVER (ORDER BY score DESC) AS recall0,
           coalesce(lag(precision) OVER (ORDER BY score DESC), precision) AS precision0
    FROM score_threshold_table
)
SELECT CAST(sum((recall - recall0) * (precision + precision0) / 2.0) AS DOUBLE) AS pr_auc FROM pts
