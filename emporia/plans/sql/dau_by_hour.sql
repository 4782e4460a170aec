-- Active devices per local (UTC+8) day and hour of the device's first launch that day.
WITH launches AS (
    SELECT common.mid AS mid, common.uid AS uid, common.ar AS ar, common.ch AS ch, common.vc AS vc, ts, (DATE '1970-01-01' + CAST((ts + 28800000) // 86400000 AS INTEGER)) AS dt
    FROM app_log WHERE (start IS NOT NULL AND (start.entry IS NOT NULL OR start.loading_time IS NOT NULL OR start.open_ad_id IS NOT NULL OR start.open_ad_ms IS NOT NULL OR start.open_ad_skip_ms IS NOT NULL))
),
dau AS (
    SELECT mid, dt, min(ts) AS ts FROM launches GROUP BY mid, dt
)
SELECT dt, lpad(CAST(((ts + 28800000) % 86400000) // 3600000 AS VARCHAR), 2, '0') AS hr, count(*) AS dau FROM dau GROUP BY 1, 2
