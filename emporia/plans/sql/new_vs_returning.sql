-- Five dashboard metrics per day for new ('1') and returning ('0') devices; rounding half up on exact values.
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
),
measures AS (
    SELECT p.common.vc AS vc, p.common.ch AS ch, p.common.ar AS ar, p.ts AS ts,
           CASE WHEN p.common.is_new = '1' THEN CASE WHEN (DATE '1970-01-01' + CAST((p.ts + 28800000) // 86400000 AS INTEGER)) = c.first_dt THEN '1' ELSE '0' END ELSE p.common.is_new END AS is_new,
           0 AS uv_ct, 1 AS pv_ct, CASE WHEN coalesce(p.page.last_page_id, '') = '' THEN 1 ELSE 0 END AS sv_ct, 0 AS uj_ct,
           coalesce(p.page.during_time, 0) AS dur_sum
    FROM pages p LEFT JOIN claims c ON p.common.mid IS NOT DISTINCT FROM c.mid
    UNION ALL
    SELECT u.vc, u.ch, u.ar, u.ts,
           CASE WHEN u.sent = '1' THEN CASE WHEN u.dt = c.first_dt THEN '1' ELSE '0' END ELSE u.sent END,
           1, 0, 0, 0, 0
    FROM uv u LEFT JOIN claims c ON u.mid IS NOT DISTINCT FROM c.mid
    UNION ALL
    SELECT j.vc, j.ch, j.ar, j.ts,
           CASE WHEN j.sent = '1' THEN CASE WHEN j.dt = c.first_dt THEN '1' ELSE '0' END ELSE j.sent END,
           0, 0, 0, 1, 0
    FROM uj j LEFT JOIN claims c ON j.mid IS NOT DISTINCT FROM c.mid
),
visitor_stats_rows AS (
SELECT make_timestamp((ts - ts % 10000) * 1000) AS stt, make_timestamp((ts - ts % 10000 + 10000) * 1000) AS edt,
       vc, ch, ar, is_new,
       sum(uv_ct)::BIGINT AS uv_ct, sum(pv_ct)::BIGINT AS pv_ct, sum(sv_ct)::BIGINT AS sv_ct,
       sum(uj_ct)::BIGINT AS uj_ct, sum(dur_sum)::BIGINT AS dur_sum
FROM measures
GROUP BY 1, 2, 3, 4, 5, 6
HAVING sum(uv_ct) <> 0 OR sum(pv_ct) <> 0 OR sum(sv_ct) <> 0 OR sum(uj_ct) <> 0 OR sum(dur_sum) <> 0
),
f AS (SELECT (DATE '1970-01-01' + CAST((epoch_ms(stt) + 28800000) // 86400000 AS INTEGER)) AS dt, is_new, sum(uv_ct) AS uv, sum(pv_ct) AS pv, sum(sv_ct) AS sv, sum(uj_ct) AS uj, sum(dur_sum) AS dur
      FROM visitor_stats_rows GROUP BY 1, 2),
d AS (SELECT DISTINCT dt FROM f),
g AS (
    SELECT d.dt, flag, coalesce(f.uv, 0) AS uv, coalesce(f.pv, 0) AS pv, coalesce(f.sv, 0) AS sv,
           coalesce(f.uj, 0) AS uj, coalesce(f.dur, 0) AS dur
    FROM d CROSS JOIN (VALUES ('1'), ('0')) v(flag) LEFT JOIN f ON f.dt = d.dt AND f.is_new = v.flag
),
m AS (
    SELECT dt, flag, 'uv' AS metric, CAST(uv AS DECIMAL(18,2)) AS v FROM g
    UNION ALL SELECT dt, flag, 'pv', CAST(pv AS DECIMAL(18,2)) FROM g
    UNION ALL SELECT dt, flag, 'jump_rate', CASE WHEN sv = 0 OR uv = 0 THEN 0
        ELSE CAST((2 * uj * 10000 + sv) // (2 * sv) AS DECIMAL(18,2)) / 100 END FROM g
    UNION ALL SELECT dt, flag, 'stay_seconds', CASE WHEN sv = 0 OR uv = 0 THEN 0
        ELSE CAST((2 * ((2 * dur + sv) // (2 * sv)) + 100) // 200 AS DECIMAL(18,2)) / 10 END FROM g
    UNION ALL SELECT dt, flag, 'pages_per_visit', CASE WHEN sv = 0 OR uv = 0 THEN 0
        ELSE CAST((2 * pv * 100 + sv) // (2 * sv) AS DECIMAL(18,2)) / 100 END FROM g
)
SELECT dt, metric, CAST(max(CASE WHEN flag = '1' THEN v END) AS DECIMAL(18,2)) AS new,
       CAST(max(CASE WHEN flag = '0' THEN v END) AS DECIMAL(18,2)) AS old
FROM m GROUP BY 1, 2
