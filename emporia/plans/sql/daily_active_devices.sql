-- First launch per device and local day; uid, ar, ch, vc come from a launch at that ts.
WITH launches AS (
    SELECT common.mid AS mid, common.uid AS uid, common.ar AS ar, common.ch AS ch, common.vc AS vc, ts, (DATE '1970-01-01' + CAST((ts + 28800000) // 86400000 AS INTEGER)) AS dt
    FROM app_log WHERE (start IS NOT NULL AND (start.entry IS NOT NULL OR start.loading_time IS NOT NULL OR start.open_ad_id IS NOT NULL OR start.open_ad_ms IS NOT NULL OR start.open_ad_skip_ms IS NOT NULL))
),
dau AS (
    SELECT mid, dt, min(ts) AS ts FROM launches GROUP BY mid, dt
)
SELECT d.mid, d.dt,
       (SELECT l.uid FROM launches l WHERE l.mid IS NOT DISTINCT FROM d.mid AND l.dt = d.dt AND l.ts = d.ts ORDER BY l.uid NULLS LAST LIMIT 1) AS uid,
       (SELECT l.ar FROM launches l WHERE l.mid IS NOT DISTINCT FROM d.mid AND l.dt = d.dt AND l.ts = d.ts ORDER BY l.uid NULLS LAST LIMIT 1) AS ar,
       (SELECT l.ch FROM launches l WHERE l.mid IS NOT DISTINCT FROM d.mid AND l.dt = d.dt AND l.ts = d.ts ORDER BY l.uid NULLS LAST LIMIT 1) AS ch,
       (SELECT l.vc FROM launches l WHERE l.mid IS NOT DISTINCT FROM d.mid AND l.dt = d.dt AND l.ts = d.ts ORDER BY l.uid NULLS LAST LIMIT 1) AS vc,
       lpad(CAST(((d.ts + 28800000) % 86400000) // 3600000 AS VARCHAR), 2, '0') AS hr, lpad(CAST(((d.ts + 28800000) % 3600000) // 60000 AS VARCHAR), 2, '0') AS mi, d.ts
FROM dau d
