-- uses: rule_scored_pairs
WITH g AS (
    SELECT score,
           count(*) FILTER (WHERE label = 1.0) AS positives,
           count(*) FILTER (WHERE label IS NULL OR label <> 1.0) AS negatives
    FROM rule_scored_pairs GROUP BY score
), c AS (
    SELECT score, positives, negatives,
           CAST(sum(positives) OVER (ORDER BY score DESC) AS DOUBLE) AS tp,
           CAST(sum(negatives) OVER (ORDER BY score DESC) AS DOUBLE) AS fp,
           CAST(sum(positives) OVER () AS DOUBLE) AS p_all,
           CAST(sum(negatives) OVER () AS DOUBLE) AS n_all
    FROM g
)
SELECT score, positives, negatives, CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp,
       CASE WHEN p_all = 0 THEN 0.0 ELSE tp / p_all END AS tpr,
       CASE WHEN n_all = 0 THEN 0.0 ELSE fp / n_all END AS fpr,
       CASE WHEN tp + fp = 0 THEN 1.0 ELSE tp / (tp + fp) END AS precision,
       CASE WHEN p_all = 0 THEN 0.0 ELSE tp / p_all END AS recall
FROM c
