-- A device's pages from each entry page until the next one.
WITH pages AS (
  SELECT DISTINCT common.mid AS mid, ts, page
  FROM app_log
  WHERE page IS NOT NULL AND common.mid IS NOT NULL
    AND coalesce(start.entry, CAST(start.loading_time AS VARCHAR), CAST(start.open_ad_id AS VARCHAR),
                 CAST(start.open_ad_ms AS VARCHAR), CAST(start.open_ad_skip_ms AS VARCHAR)) IS NULL
), placed AS (
  SELECT *, max(CASE WHEN coalesce(page.last_page_id, '') = '' THEN ts END) OVER (PARTITION BY mid ORDER BY ts) AS start_ts
  FROM pages
)
SELECT mid, start_ts, max(ts) AS end_ts, CAST(make_timestamp(start_ts * 1000) + INTERVAL 8 HOUR AS DATE) AS dt,
       count(*) AS pages, count(DISTINCT CASE WHEN page.page_id = 'good_detail' THEN page.item END) AS products,
       CAST(sum(coalesce(page.during_time, 0)) AS BIGINT) AS during_time,
       coalesce(bool_or(page.page_id = 'payment_done'), false) AS paid
FROM placed WHERE start_ts IS NOT NULL
GROUP BY mid, start_ts
