-- uses: paper_documents
SELECT doc, t AS term
FROM (SELECT doc, unnest(regexp_split_to_array(
        lower(concat_ws(' ', CAST(pub_year AS VARCHAR), title, authors)), '[^\p{L}\p{N}]+')) AS t
      FROM paper_documents)
WHERE t <> '' AND t NOT IN (SELECT unnest({stop_words}))
