-- First entry page per device and local day, with the repaired new flag.
WITH claims AS (
    SELECT common.mid AS mid, min((DATE '1970-01-01' + CAST((ts + 28800000) // 86400000 AS INTEGER))) AS first_dt
    FROM app_log WHERE common.is_new = '1' GROUP BY common.mid
),
pages AS (
    SELECT * FROM app_log WHERE page IS NOT NULL AND NOT (start IS NOT NULL AND (start.entry IS NOT NULL OR start.loading_time IS NOT NULL OR start.open_ad_id IS NOT NULL OR start.open_ad_ms IS NOT NULL OR start.open_ad_skip_ms IS NOT NULL))
),
entries AS (
    SELECT common.mid AS mid, (DATE '1970-01-01' + CAST((ts + 28800000) // 86400000 AS INTEGER)) AS dt, ts, common.ar AS ar, common.ch AS ch, common.vc AS vc,
           common.is_new AS sent, page.page_id AS page_id
    FROM pages WHERE coalesce(page.last_page_id, '') = ''
),
uv AS (
    SELECT mid, dt, min(ts) AS ts,
           arg_min(ar, ts) AS ar, arg_min(ch, ts) AS ch, arg_min(vc, ts) AS vc,
           arg_min(sent, ts) AS sent, arg_min(page_id, ts) AS page_id
    FROM entries GROUP BY mid, dt
)
SELECT u.mid, u.dt, u.ts, u.ar, u.ch, u.vc,
       CASE WHEN u.sent = '1' THEN CASE WHEN u.dt = c.first_dt THEN '1' ELSE '0' END ELSE u.sent END AS is_new,
       u.page_id
FROM uv u LEFT JOIN claims c ON u.mid IS NOT DISTINCT FROM c.mid
