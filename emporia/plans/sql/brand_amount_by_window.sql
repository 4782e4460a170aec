-- Allocated amounts per brand per five-second window of the order's time.
WITH cur_user_info AS (
    SELECT data FROM (
        SELECT data, row_number() OVER (PARTITION BY TRY_CAST(json_extract_string(data, '$.id') AS BIGINT)
                                         ORDER BY ts DESC, seq DESC) AS rn
        FROM db_changes
        WHERE "table" = 'user_info' AND type IN ('insert', 'update', 'bootstrap-insert')
          AND data IS NOT NULL AND trim(data) <> '{}'
    ) WHERE rn = 1
),
users AS (
    SELECT TRY_CAST(json_extract_string(data, '$.id') AS BIGINT) AS id, json_extract_string(data, '$.user_level') AS user_level,
           TRY_CAST(json_extract_string(data, '$.birthday') AS DATE) AS birthday, json_extract_string(data, '$.gender') AS gender
    FROM cur_user_info
),
user_dim AS (
    SELECT id, user_level, birthday, gender,
           CASE WHEN birthday IS NULL THEN NULL
                WHEN 2026 - year(birthday) < 20 THEN '20岁以下'
                WHEN 2026 - year(birthday) < 30 THEN '20岁到30岁之间'
                ELSE '30岁以上' END AS age_group,
           CASE gender WHEN 'F' THEN '女' WHEN 'M' THEN '男' END AS gender_label
    FROM users
),
cur_base_province AS (
    SELECT data FROM (
        SELECT data, row_number() OVER (PARTITION BY TRY_CAST(json_extract_string(data, '$.id') AS BIGINT)
                                         ORDER BY ts DESC, seq DESC) AS rn
        FROM db_changes
        WHERE "table" = 'base_province' AND type IN ('insert', 'update', 'bootstrap-insert')
          AND data IS NOT NULL AND trim(data) <> '{}'
    ) WHERE rn = 1
),
prov AS (
    SELECT TRY_CAST(json_extract_string(data, '$.id') AS BIGINT) AS id, json_extract_string(data, '$.name') AS name, json_extract_string(data, '$.area_code') AS area_code,
           json_extract_string(data, '$.iso_code') AS iso_code, json_extract_string(data, '$.iso_3166_2') AS iso_3166_2
    FROM cur_base_province
),
cur_sku_info AS (
    SELECT data FROM (
        SELECT data, row_number() OVER (PARTITION BY TRY_CAST(json_extract_string(data, '$.id') AS BIGINT)
                                         ORDER BY ts DESC, seq DESC) AS rn
        FROM db_changes
        WHERE "table" = 'sku_info' AND type IN ('insert', 'update', 'bootstrap-insert')
          AND data IS NOT NULL AND trim(data) <> '{}'
    ) WHERE rn = 1
),
cur_spu_info AS (
    SELECT data FROM (
        SELECT data, row_number() OVER (PARTITION BY TRY_CAST(json_extract_string(data, '$.id') AS BIGINT)
                                         ORDER BY ts DESC, seq DESC) AS rn
        FROM db_changes
        WHERE "table" = 'spu_info' AND type IN ('insert', 'update', 'bootstrap-insert')
          AND data IS NOT NULL AND trim(data) <> '{}'
    ) WHERE rn = 1
),
cur_base_trademark AS (
    SELECT data FROM (
        SELECT data, row_number() OVER (PARTITION BY TRY_CAST(json_extract_string(data, '$.id') AS BIGINT)
                                         ORDER BY ts DESC, seq DESC) AS rn
        FROM db_changes
        WHERE "table" = 'base_trademark' AND type IN ('insert', 'update', 'bootstrap-insert')
          AND data IS NOT NULL AND trim(data) <> '{}'
    ) WHERE rn = 1
),
cur_base_category3 AS (
    SELECT data FROM (
        SELECT data, row_number() OVER (PARTITION BY TRY_CAST(json_extract_string(data, '$.id') AS BIGINT)
                                         ORDER BY ts DESC, seq DESC) AS rn
        FROM db_changes
        WHERE "table" = 'base_category3' AND type IN ('insert', 'update', 'bootstrap-insert')
          AND data IS NOT NULL AND trim(data) <> '{}'
    ) WHERE rn = 1
),
sku_dim AS (
    SELECT TRY_CAST(json_extract_string(s.data, '$.id') AS BIGINT) AS sku_id, TRY_CAST(json_extract_string(s.data, '$.spu_id') AS BIGINT) AS spu_id,
           TRY_CAST(json_extract_string(s.data, '$.tm_id') AS BIGINT) AS tm_id, TRY_CAST(json_extract_string(s.data, '$.category3_id') AS BIGINT) AS category3_id,
           TRY_CAST(json_extract_string(s.data, '$.price') AS DECIMAL(18,2)) AS price, json_extract_string(s.data, '$.sku_name') AS sku_name,
           (CAST(strptime(json_extract_string(s.data, '$.create_time'), '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) - INTERVAL 8 HOUR) AS create_time,
           json_extract_string(p.data, '$.spu_name') AS spu_name, json_extract_string(t.data, '$.tm_name') AS tm_name,
           json_extract_string(c.data, '$.name') AS category3_name
    FROM cur_sku_info s
    LEFT JOIN cur_spu_info p ON TRY_CAST(json_extract_string(p.data, '$.id') AS BIGINT) = TRY_CAST(json_extract_string(s.data, '$.spu_id') AS BIGINT)
    LEFT JOIN cur_base_trademark t ON TRY_CAST(json_extract_string(t.data, '$.id') AS BIGINT) = TRY_CAST(json_extract_string(s.data, '$.tm_id') AS BIGINT)
    LEFT JOIN cur_base_category3 c ON TRY_CAST(json_extract_string(c.data, '$.id') AS BIGINT) = TRY_CAST(json_extract_string(s.data, '$.category3_id') AS BIGINT)
),
placed AS (SELECT DISTINCT ON (id) * FROM order_info WHERE order_status = '1001' ORDER BY id),
lines AS (SELECT DISTINCT ON (id) * FROM order_detail ORDER BY id),
firsts AS (SELECT DISTINCT ON (user_id) id FROM placed ORDER BY user_id, create_time, id),
oe AS (
    SELECT o.id, o.user_id, o.province_id, o.order_status, o.total_amount, o.original_total_amount, o.feight_fee,
           o.create_time, (DATE '1970-01-01' + CAST((epoch_ms(o.create_time) + 28800000) // 86400000 AS INTEGER)) AS dt, p.name AS province_name,
           p.area_code AS province_area_code, p.iso_code AS province_iso_code,
           u.age_group AS user_age_group, u.gender_label AS user_gender,
           CASE WHEN f.id IS NULL THEN '0' ELSE '1' END AS if_first_order,
           o.activity_reduce_amount, o.coupon_reduce_amount
    FROM placed o
    LEFT JOIN prov p ON p.id = o.province_id
    LEFT JOIN user_dim u ON u.id = o.user_id
    LEFT JOIN firsts f ON f.id = o.id
),
le AS (
    SELECT l.id, l.order_id, l.sku_id, l.sku_name, l.order_price, l.sku_num, l.create_time,
           s.spu_id, s.tm_id, s.category3_id, s.spu_name, s.tm_name, s.category3_name
    FROM lines l LEFT JOIN sku_dim s ON s.sku_id = l.sku_id
),
wj AS (
    SELECT l.id AS order_detail_id, l.order_id, o.order_status, o.create_time, o.user_id, l.sku_id,
           l.order_price AS sku_price, l.sku_num, l.sku_name,
           CAST(o.activity_reduce_amount + o.coupon_reduce_amount AS DECIMAL(18,2)) AS benefit_reduce_amount,
           o.original_total_amount, o.feight_fee, o.total_amount AS final_total_amount, o.if_first_order,
           o.province_name, o.province_area_code, o.user_age_group, o.user_gender, o.dt,
           l.spu_id, l.tm_id, l.category3_id, l.spu_name, l.tm_name, l.category3_name,
           CAST(round(l.order_price * 100) AS HUGEINT) * l.sku_num * CAST(round(o.total_amount * 100) AS HUGEINT) AS num,
           CAST(round(o.original_total_amount * 100) AS HUGEINT) AS den
    FROM le l JOIN oe o ON l.order_id = o.id AND abs(epoch_ms(l.create_time) - epoch_ms(o.create_time)) <= 600000
),
ws AS (
    SELECT *, CASE WHEN den = 0 THEN 0 ELSE (2 * num + den) // (2 * den) END AS share,
           max(order_detail_id) OVER (PARTITION BY order_id) AS last_id
    FROM wj
),
wide AS (
    SELECT * EXCLUDE (num, den, share, last_id, share_sum),
           CAST(CAST(CASE WHEN order_detail_id = last_id
                          THEN CAST(round(final_total_amount * 100) AS HUGEINT) - (share_sum - share)
                          ELSE share END AS DECIMAL(38, 0)) / 100 AS DECIMAL(18, 2)) AS final_detail_amount
    FROM (SELECT *, sum(share) OVER (PARTITION BY order_id) AS share_sum FROM ws)
)
SELECT make_timestamp((epoch_ms(create_time) - epoch_ms(create_time) % 5000) * 1000) AS stat_time,
       tm_id AS trademark_id, max(tm_name) AS trademark_name, CAST(sum(final_detail_amount) AS DECIMAL(18,2)) AS amount
FROM wide GROUP BY 1, 2
