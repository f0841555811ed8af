WITH flags AS (
  SELECT paper_id,
         pub_year IS NOT NULL AS has_year,
         coalesce(regexp_matches(title, '[^\s\p{Z}\x0B\x{85}]'), false) AS has_title,
         coalesce(regexp_matches(authors, '[^\s\p{Z}\x0B\x{85}]'), false) AS has_authors
  FROM papers
),
usable AS (SELECT DISTINCT paper_id FROM flags WHERE has_year AND has_title AND has_authors)
SELECT *,
       (SELECT avg(CASE WHEN s.paper_id IS NOT NULL AND d.paper_id IS NOT NULL THEN 1.0 ELSE 0.0 END)
        FROM pair_labels p
        LEFT JOIN usable s ON s.paper_id = p.src_id
        LEFT JOIN usable d ON d.paper_id = p.dst_id) AS usable_pair_share
FROM flags
