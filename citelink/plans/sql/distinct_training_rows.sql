-- uses: filled_enriched_pairs
SELECT DISTINCT * FROM filled_enriched_pairs
