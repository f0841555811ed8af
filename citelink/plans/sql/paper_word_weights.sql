-- uses: paper_word_terms, term_idf
SELECT t.doc, t.term, t.tf, t.tf * i.idf AS weight
FROM (SELECT doc, term, count(*) AS tf FROM paper_word_terms GROUP BY ALL) t
JOIN term_idf i USING (term)
