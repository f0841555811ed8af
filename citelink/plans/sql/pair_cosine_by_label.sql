-- uses: labeled_pair_cosine
SELECT label, count(*) AS pairs, avg(cosine) AS mean_cosine, min(cosine) AS min_cosine,
       quantile_disc(cosine, 0.25) AS q25_cosine, quantile_disc(cosine, 0.5) AS median_cosine,
       quantile_disc(cosine, 0.75) AS q75_cosine, max(cosine) AS max_cosine
FROM labeled_pair_cosine
GROUP BY label
