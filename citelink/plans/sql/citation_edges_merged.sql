SELECT src_id, dst_id, min(harvested_at) AS first_harvested_at, max(harvested_at) AS last_harvested_at,
       count(*) AS harvests
FROM citations WHERE dst_id IS NOT NULL GROUP BY src_id, dst_id
