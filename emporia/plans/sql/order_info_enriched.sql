-- Placed orders with province and user attributes, first-order flag and local day.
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
placed AS (SELECT DISTINCT ON (id) * FROM order_info WHERE order_status = '1001' ORDER BY id),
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
)
SELECT * EXCLUDE (activity_reduce_amount, coupon_reduce_amount) FROM oe
