-- uses: rule_scored_pairs
WITH g AS (
    SELECT prediction AS score,
           count(*) FILTER (WHERE label = 1.0) AS positives,
           count(*) FILTER (WHERE label IS NULL OR label <> 1.0) AS negatives
    FROM rule_scored_pairs GROUP BY prediction
), c AS (
    SELECT score,
           CAST(sum(positives) OVER (ORDER BY score DESC) AS DOUBLE) AS tp,
           CAST(sum(negatives) OVER (ORDER BY score DESC) AS DOUBLE) AS fp,
           CAST(sum(positives) OVER () AS DOUBLE) AS p_all,
           CAST(sum(negatives) OVER () AS DOUBLE) AS n_all
    FROM g
), t AS (
    SELECT score,
           CASE WHEN p_all = 0 THEN 0.0 ELSE tp / p_all END AS tpr,
           CASE WHEN n_all = 0 THEN 0.0 ELSE fp / n_all END AS fpr,
           CASE WHEN tp + fp = 0 THEN 1.0 ELSE tp / (tp + fp) END AS precision
    FROM c
), pts AS (
    SELECT fpr, tpr, precision,
           lag(fpr, 1, 0.0) OVER (ORDER BY score DESC) AS fpr0,
           lag(tpr, 1, 0.0) OVER (ORDER BY score DESC) AS tpr0,
           coalesce(lag(precision) OVER (ORDER BY score DESC), precision) AS precision0,
           row_number() OVER (ORDER BY score ASC) AS from_bottom
    FROM t
)
SELECT CAST(sum((fpr - fpr0) * (tpr + tpr0) / 2.0)
            + coalesce(max(CASE WHEN from_bottom = 1 THEN (1.0 - fpr) * (tpr + 1.0) / 2.0 END), 0.0)
       AS DOUBLE) AS roc_auc,
       CAST(sum((tpr - tpr0) * (precision + precision0) / 2.0) AS DOUBLE) AS pr_auc
FROM pts
