-- uses: rule_scored_pairs
WITH c AS (
    SELECT CAST(count(*) FILTER (WHERE prediction = 1.0 AND label = 1.0) AS DOUBLE) AS tp,
           CAST(count(*) FILTER (WHERE prediction = 1.0 AND label = 0.0) AS DOUBLE) AS fp,
           CAST(count(*) FILTER (WHERE prediction = 0.0 AND label = 1.0) AS DOUBLE) AS fn
    FROM rule_scored_pairs
), pr AS (SELECT tp / nullif(tp + fp, 0) AS precision, tp / nullif(tp + fn, 0) AS recall FROM c)
SELECT precision, recall, 2.0 * precision * recall / nullif(precision + recall, 0) AS f1 FROM pr
