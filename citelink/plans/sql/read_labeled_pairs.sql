-- Fields split at every single space; ids are ASCII digits, labels plain decimals.
WITH f AS (
    SELECT line_id, string_split(line, ' ') AS p FROM raw_lines WHERE kind = 'pair'
)
SELECT line_id,
       CASE WHEN regexp_full_match(coalesce(p[1], ''), '[0-9]+') THEN TRY_CAST(p[1] AS BIGINT) END AS src_id,
       CASE WHEN regexp_full_match(coalesce(p[2], ''), '[0-9]+') THEN TRY_CAST(p[2] AS BIGINT) END AS dst_id,
       CASE WHEN regexp_full_match(coalesce(p[3], ''), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(p[3] AS DOUBLE) END AS label
FROM f
