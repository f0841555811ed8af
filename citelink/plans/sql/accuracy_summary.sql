-- uses: rule_scored_pairs
SELECT count(*) AS total,
       count(*) FILTER (WHERE prediction = label) AS correct,
       count(*) FILTER (WHERE prediction <> label) AS wrong,
       CAST(count(*) FILTER (WHERE prediction = label) AS DOUBLE) / nullif(count(*), 0) AS ratio_correct,
       CAST(count(*) FILTER (WHERE prediction <> label) AS DOUBLE) / nullif(count(*), 0) AS ratio_wrong
FROM rule_scored_pairs
