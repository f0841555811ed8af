SELECT time_bucket(INTERVAL 1 DAY, harvested_at) AS day_start, count(*) AS rows,
       count(DISTINCT CASE WHEN dst_id IS NOT NULL THEN {'s': src_id, 'd': dst_id} END) AS edges,
       count(DISTINCT src_id) AS citing_papers
FROM citations GROUP BY 1
