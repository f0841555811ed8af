-- Distinct papers records, numbered, with the number of identical rows.
SELECT row_number() OVER (ORDER BY paper_id, pub_year, title, authors, journal, abstract) AS doc,
       paper_id, pub_year, title, authors, journal, abstract, copies
FROM (SELECT paper_id, pub_year, title, authors, journal, abstract, count(*) AS copies
      FROM papers GROUP BY ALL)
