-- Ids and years are whole numbers, printed as a JVM prints doubles:
-- '7.0' below ten million, '9.510123E9' from ten million on.
SELECT paper_id, concat_ws(',',
    CASE WHEN paper_id IS NULL THEN NULL
         WHEN paper_id < 10000000 THEN CAST(paper_id AS VARCHAR) || '.0'
         ELSE substr(rtrim(CAST(paper_id AS VARCHAR), '0'), 1, 1) || '.'
              || coalesce(nullif(substr(rtrim(CAST(paper_id AS VARCHAR), '0'), 2), ''), '0')
              || 'E' || CAST(length(CAST(paper_id AS VARCHAR)) - 1 AS VARCHAR) END,
    CASE WHEN pub_year IS NULL THEN NULL ELSE CAST(pub_year AS VARCHAR) || '.0' END,
    title, authors) AS text
FROM papers
