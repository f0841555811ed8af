WITH steps AS (
  SELECT *, harvested_at > lag(harvested_at) OVER w + INTERVAL 168 HOURS AS gap FROM citations WHERE dst_id IS NOT NULL
  WINDOW w AS (PARTITION BY dst_id ORDER BY harvested_at)
),
numbered AS (
  SELECT *, sum(CASE WHEN gap THEN 1 ELSE 0 END) OVER (PARTITION BY dst_id ORDER BY harvested_at) AS burst FROM steps
)
SELECT dst_id, min(harvested_at) AS burst_start, max(harvested_at) AS burst_end, count(*) AS harvest_rows, count(DISTINCT src_id) AS citing_papers
FROM numbered GROUP BY dst_id, burst
