WITH conflicted AS (
    SELECT paper_id FROM (SELECT DISTINCT * FROM papers) GROUP BY paper_id HAVING count(*) > 1
)
SELECT paper_id, 'no_year' AS problem, pub_year, title FROM papers WHERE pub_year IS NULL
UNION ALL
SELECT paper_id, 'bad_year', pub_year, title FROM papers WHERE pub_year NOT BETWEEN 1992 AND 2003
UNION ALL
SELECT paper_id, 'no_title', pub_year, title FROM papers WHERE title IS NULL OR NOT regexp_matches(title, '[^\s\p{Z}\x0B\x{85}]')
UNION ALL
SELECT paper_id, 'no_authors', pub_year, title FROM papers WHERE authors IS NULL OR NOT regexp_matches(authors, '[^\s\p{Z}\x0B\x{85}]')
UNION ALL
SELECT paper_id, 'conflicting_id', pub_year, title FROM papers WHERE paper_id IN (SELECT paper_id FROM conflicted)
