-- uses: rule_scored_pairs
SELECT CAST(count(*) FILTER (WHERE prediction = 1.0 AND label = 1.0) AS DOUBLE) / nullif(count(*), 0) AS tp,
       CAST(count(*) FILTER (WHERE prediction = 1.0 AND label = 0.0) AS DOUBLE) / nullif(count(*), 0) AS fp,
       CAST(count(*) FILTER (WHERE prediction = 0.0 AND label = 0.0) AS DOUBLE) / nullif(count(*), 0) AS tn,
       CAST(count(*) FILTER (WHERE prediction = 0.0 AND label = 1.0) AS DOUBLE) / nullif(count(*), 0) AS fn
FROM rule_scored_pairs
