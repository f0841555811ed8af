WITH f AS (
    SELECT line_id, string_split(line, chr(9)) AS p FROM raw_lines
    WHERE kind = 'edge' AND line <> '' AND NOT starts_with(line, '#')
)
SELECT line_id,
       CASE WHEN regexp_full_match(coalesce(p[1], ''), '[0-9]+') THEN TRY_CAST(p[1] AS BIGINT) END AS src_id,
       CASE WHEN regexp_full_match(coalesce(p[2], ''), '[0-9]+') THEN TRY_CAST(p[2] AS BIGINT) END AS dst_id
FROM f
