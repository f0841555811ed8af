WITH v AS (
    SELECT paper_id, pub_year, title, authors, journal, abstract, count(*) AS n FROM papers GROUP BY ALL
), g AS (
    SELECT paper_id, CAST(sum(n) AS BIGINT) AS rows, count(*) AS versions,
           count(DISTINCT abstract) > 1 OR (count(abstract) > 0 AND count(abstract) < count(*)) AS d_abstract,
           count(DISTINCT authors) > 1 OR (count(authors) > 0 AND count(authors) < count(*)) AS d_authors,
           count(DISTINCT journal) > 1 OR (count(journal) > 0 AND count(journal) < count(*)) AS d_journal,
           count(DISTINCT pub_year) > 1 OR (count(pub_year) > 0 AND count(pub_year) < count(*)) AS d_pub_year,
           count(DISTINCT title) > 1 OR (count(title) > 0 AND count(title) < count(*)) AS d_title
    FROM v GROUP BY paper_id
)
SELECT paper_id, rows, versions,
       list_filter([CASE WHEN d_abstract THEN 'abstract' END, CASE WHEN d_authors THEN 'authors' END,
                    CASE WHEN d_journal THEN 'journal' END, CASE WHEN d_pub_year THEN 'pub_year' END,
                    CASE WHEN d_title THEN 'title' END], lambda x: x IS NOT NULL) AS differing
FROM g WHERE rows > 1
