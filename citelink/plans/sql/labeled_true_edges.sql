SELECT src_id, dst_id, CAST(1 AS DOUBLE) AS label FROM citations
