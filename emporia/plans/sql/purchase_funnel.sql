-- Devices per local day that reach each page in turn, each strictly later than the one before.
WITH pages AS (
  SELECT DISTINCT common.mid AS mid, CAST(make_timestamp(ts * 1000) + INTERVAL 8 HOUR AS DATE) AS dt, ts, page.page_id AS page_id
  FROM app_log
  WHERE page IS NOT NULL AND common.mid IS NOT NULL
    AND coalesce(start.entry, CAST(start.loading_time AS VARCHAR), CAST(start.open_ad_id AS VARCHAR),
                 CAST(start.open_ad_ms AS VARCHAR), CAST(start.open_ad_skip_ms AS VARCHAR)) IS NULL
),
s1 AS (SELECT mid, dt, min(ts) AS t FROM pages WHERE page_id = 'good_detail' GROUP BY mid, dt),
s2 AS (SELECT p.mid, p.dt, min(ts) AS t FROM pages p JOIN s1 s ON p.mid = s.mid AND p.dt = s.dt AND ts > t WHERE page_id = 'cart' GROUP BY p.mid, p.dt),
s3 AS (SELECT p.mid, p.dt, min(ts) AS t FROM pages p JOIN s2 s ON p.mid = s.mid AND p.dt = s.dt AND ts > t WHERE page_id = 'trade' GROUP BY p.mid, p.dt),
s4 AS (SELECT p.mid, p.dt, min(ts) AS t FROM pages p JOIN s3 s ON p.mid = s.mid AND p.dt = s.dt AND ts > t WHERE page_id = 'payment' GROUP BY p.mid, p.dt),
s5 AS (SELECT p.mid, p.dt, min(ts) AS t FROM pages p JOIN s4 s ON p.mid = s.mid AND p.dt = s.dt AND ts > t WHERE page_id = 'payment_done' GROUP BY p.mid, p.dt),
counted AS (
  SELECT dt, 1 AS step, 'good_detail' AS page_id, count(*) AS devices FROM s1 GROUP BY dt
  UNION ALL SELECT d.dt, 2, 'cart', count(s.mid) FROM (SELECT DISTINCT dt FROM s1) d LEFT JOIN s2 s ON s.dt = d.dt GROUP BY d.dt
  UNION ALL SELECT d.dt, 3, 'trade', count(s.mid) FROM (SELECT DISTINCT dt FROM s1) d LEFT JOIN s3 s ON s.dt = d.dt GROUP BY d.dt
  UNION ALL SELECT d.dt, 4, 'payment', count(s.mid) FROM (SELECT DISTINCT dt FROM s1) d LEFT JOIN s4 s ON s.dt = d.dt GROUP BY d.dt
  UNION ALL SELECT d.dt, 5, 'payment_done', count(s.mid) FROM (SELECT DISTINCT dt FROM s1) d LEFT JOIN s5 s ON s.dt = d.dt GROUP BY d.dt
), beside AS (SELECT *, lag(devices) OVER (PARTITION BY dt ORDER BY step) AS before FROM counted)
SELECT dt, step, page_id, devices,
       CAST(CASE WHEN step = 1 THEN 100 WHEN before = 0 THEN 0
                 ELSE ((20000 * devices + before) // (2 * before)) / 100 END AS DECIMAL(5,2)) AS pct_of_previous
FROM beside
