-- Entry pages with no other distinct page row of the device within the next 10 s.
WITH claims AS (
    SELECT common.mid AS mid, min((DATE '1970-01-01' + CAST((ts + 28800000) // 86400000 AS INTEGER))) AS first_dt
    FROM app_log WHERE common.is_new = '1' GROUP BY common.mid
),
pages AS (
    SELECT * FROM app_log WHERE page IS NOT NULL AND NOT (start IS NOT NULL AND (start.entry IS NOT NULL OR start.loading_time IS NOT NULL OR start.open_ad_id IS NOT NULL OR start.open_ad_ms IS NOT NULL OR start.open_ad_skip_ms IS NOT NULL))
),
dpages AS (
    SELECT *, row_number() OVER () AS rid FROM (SELECT DISTINCT * FROM pages)
),
uj AS (
    SELECT e.common.mid AS mid, e.ts AS ts, e.page.page_id AS page_id, e.common.ar AS ar, e.common.ch AS ch,
           e.common.vc AS vc, e.common.is_new AS sent, (DATE '1970-01-01' + CAST((e.ts + 28800000) // 86400000 AS INTEGER)) AS dt
    FROM dpages e
    WHERE coalesce(e.page.last_page_id, '') = ''
      AND NOT EXISTS (
        SELECT 1 FROM dpages o
        WHERE o.common.mid IS NOT DISTINCT FROM e.common.mid AND o.rid <> e.rid
          AND o.ts >= e.ts AND o.ts < e.ts + 10000)
)
SELECT u.mid, u.ts, u.page_id, u.ar, u.ch, u.vc,
       CASE WHEN u.sent = '1' THEN CASE WHEN u.dt = c.first_dt THEN '1' ELSE '0' END ELSE u.sent END AS is_new
FROM uj u LEFT JOIN claims c ON u.mid IS NOT DISTINCT FROM c.mid
