-- The client's new-device claim holds only on the local day of the device's first claim.
WITH claims AS (
    SELECT common.mid AS mid, min((DATE '1970-01-01' + CAST((ts + 28800000) // 86400000 AS INTEGER))) AS first_dt
    FROM app_log WHERE common.is_new = '1' GROUP BY common.mid
),
r AS (SELECT common.mid AS mid, ts, common.is_new AS sent, (DATE '1970-01-01' + CAST((ts + 28800000) // 86400000 AS INTEGER)) AS dt FROM app_log)
SELECT r.mid, r.ts, r.sent AS is_new_sent,
       CASE WHEN r.sent = '1' THEN CASE WHEN r.dt = c.first_dt THEN '1' ELSE '0' END ELSE r.sent END AS is_new
FROM r LEFT JOIN claims c ON r.mid IS NOT DISTINCT FROM c.mid
