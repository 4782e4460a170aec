-- Devices by first active day and how many are active again so many days later.
WITH active AS (
  SELECT DISTINCT common.mid AS mid, CAST(make_timestamp(ts * 1000) + INTERVAL 8 HOUR AS DATE) AS dt
  FROM app_log
  WHERE common.mid IS NOT NULL
    AND coalesce(start.entry, CAST(start.loading_time AS VARCHAR), CAST(start.open_ad_id AS VARCHAR),
                 CAST(start.open_ad_ms AS VARCHAR), CAST(start.open_ad_skip_ms AS VARCHAR)) IS NOT NULL
), firsts AS (SELECT mid, min(dt) AS first_dt FROM active GROUP BY mid),
cohorts AS (SELECT first_dt, count(*) AS cohort_devices FROM firsts GROUP BY first_dt)
SELECT first_dt, CAST(dt - first_dt AS INT) AS days_after, cohort_devices, count(*) AS devices,
       CAST(((20000 * count(*) + cohort_devices) // (2 * cohort_devices)) / 100 AS DECIMAL(5,2)) AS retention_pct
FROM active JOIN firsts USING (mid) JOIN cohorts USING (first_dt)
GROUP BY first_dt, dt, cohort_devices
