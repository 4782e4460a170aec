-- Launch rows flattened with local date, hour and minute.
SELECT common.mid AS mid, common.uid AS uid, common.ar AS ar, common.ch AS ch, common.vc AS vc, ts,
       (DATE '1970-01-01' + CAST((ts + 28800000) // 86400000 AS INTEGER)) AS dt, lpad(CAST(((ts + 28800000) % 86400000) // 3600000 AS VARCHAR), 2, '0') AS hr, lpad(CAST(((ts + 28800000) % 3600000) // 60000 AS VARCHAR), 2, '0') AS mi, start.entry AS entry, start.loading_time AS loading_time
FROM app_log WHERE (start IS NOT NULL AND (start.entry IS NOT NULL OR start.loading_time IS NOT NULL OR start.open_ad_id IS NOT NULL OR start.open_ad_ms IS NOT NULL OR start.open_ad_skip_ms IS NOT NULL))
