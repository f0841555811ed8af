SELECT src_id, dst_id, min(harvested_at) AS first_harvested_at
FROM citations WHERE dst_id IS NOT NULL GROUP BY src_id, dst_id
