-- uses: enriched_training_pairs
SELECT CAST(row_number() OVER w AS INTEGER) AS rank, *
FROM enriched_training_pairs
WINDOW w AS (ORDER BY src_id, dst_id, label ASC NULLS FIRST, src_pub_year ASC NULLS FIRST,
             src_title ASC NULLS FIRST, src_authors ASC NULLS FIRST, dst_pub_year ASC NULLS FIRST,
             dst_title ASC NULLS FIRST, dst_authors ASC NULLS FIRST)
QUALIFY row_number() OVER w <= 20
