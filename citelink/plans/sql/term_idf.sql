-- uses: paper_documents, paper_word_terms
SELECT term, count(DISTINCT doc) AS df,
       ln(((SELECT count(*) FROM paper_documents) + 1.0) / (count(DISTINCT doc) + 1.0)) AS idf
FROM paper_word_terms GROUP BY term
