SELECT paper_id, concat_ws(' ', CAST(pub_year AS VARCHAR), title, authors) AS text FROM papers
