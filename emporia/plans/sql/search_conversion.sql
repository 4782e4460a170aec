-- Visits per search phrase, and those that later see a product page or complete a payment.
WITH pages AS (
  SELECT common.mid AS mid, ts, page.page_id AS page_id, page.item AS item, page.last_page_id AS last_page_id
  FROM app_log
  WHERE page IS NOT NULL AND common.mid IS NOT NULL
    AND coalesce(start.entry, CAST(start.loading_time AS VARCHAR), CAST(start.open_ad_id AS VARCHAR),
                 CAST(start.open_ad_ms AS VARCHAR), CAST(start.open_ad_skip_ms AS VARCHAR)) IS NULL
), placed AS (
  SELECT *, max(CASE WHEN coalesce(last_page_id, '') = '' THEN ts END) OVER (PARTITION BY mid ORDER BY ts) AS start_ts FROM pages
), visits AS (
  SELECT mid, start_ts, max(ts) FILTER (page_id = 'good_detail') AS product_ts, max(ts) FILTER (page_id = 'payment_done') AS paid_ts
  FROM placed WHERE start_ts IS NOT NULL GROUP BY ALL
), searches AS (
  SELECT mid, start_ts, trim(regexp_replace(lower(item), '[\x{09}-\x{0D}\x{85}\p{Z}]+', ' ', 'g'), ' ') AS phrase, min(ts) AS first_ts
  FROM placed WHERE start_ts IS NOT NULL AND page_id = 'good_list' AND item IS NOT NULL GROUP BY ALL
), counted AS (
  SELECT phrase, count(*) AS visits, count(*) FILTER (product_ts > first_ts) AS product_visits, count(*) FILTER (paid_ts > first_ts) AS paid_visits
  FROM searches JOIN visits USING (mid, start_ts) WHERE phrase <> '' GROUP BY phrase
)
SELECT *, CAST(((20000 * paid_visits + visits) // (2 * visits)) / 100 AS DECIMAL(5,2)) AS paid_pct FROM counted
