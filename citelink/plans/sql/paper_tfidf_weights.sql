-- uses: paper_documents, paper_word_weights
SELECT d.paper_id, w.term, w.tf, w.weight
FROM paper_word_weights w JOIN paper_documents d USING (doc)
