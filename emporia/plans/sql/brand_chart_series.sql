-- The daily brand ranking as a category array and a value array in rank order.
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
wi AS (
    SELECT l.id AS detail_id, l.order_id, l.sku_id, l.sku_name, l.order_price, l.sku_num, l.split_total_amount,
           l.split_activity_amount, l.split_coupon_amount, o.user_id, o.province_id, o.order_status, o.total_amount,
           o.activity_reduce_amount, o.coupon_reduce_amount, o.original_total_amount, o.feight_fee, o.create_time,
           CAST((DATE '1970-01-01' + CAST((epoch_ms(o.create_time) + 28800000) // 86400000 AS INTEGER)) AS VARCHAR) AS create_date, lpad(CAST(((epoch_ms(o.create_time) + 28800000) % 86400000) // 3600000 AS VARCHAR), 2, '0') AS create_hour,
           CAST(2026 - year(u.birthday) AS INTEGER) AS user_age, u.gender AS user_gender,
           p.name AS province_name, p.area_code AS province_area_code, p.iso_code AS province_iso_code,
           p.iso_3166_2 AS province_3166_2_code, s.spu_id, s.tm_id, s.category3_id, s.spu_name, s.tm_name, s.category3_name
    FROM lines l
    JOIN placed o ON l.order_id = o.id AND epoch_ms(l.create_time) - epoch_ms(o.create_time) BETWEEN -5000 AND 5000
    LEFT JOIN users u ON u.id = o.user_id
    LEFT JOIN prov p ON p.id = o.province_id
    LEFT JOIN sku_dim s ON s.sku_id = l.sku_id
),
pw AS (
    SELECT p.id AS payment_id, p.create_time AS payment_create_time, p.callback_time, p.payment_type,
           p.total_amount, p.user_id, w.order_id, w.detail_id, w.sku_id, w.sku_name, w.order_price, w.sku_num,
           w.split_total_amount, w.province_id, w.create_time AS order_create_time, w.spu_id, w.tm_id, w.category3_id
    FROM (SELECT DISTINCT ON (id) * FROM payment_info ORDER BY id) p
    JOIN wi w ON w.order_id = p.order_id AND epoch_ms(w.create_time) - epoch_ms(p.create_time) BETWEEN -20000 AND 0
),
pages AS (SELECT * FROM app_log WHERE page IS NOT NULL AND NOT (start IS NOT NULL AND (start.entry IS NOT NULL OR start.loading_time IS NOT NULL OR start.open_ad_id IS NOT NULL OR start.open_ad_ms IS NOT NULL OR start.open_ad_skip_ms IS NOT NULL))),
ev AS (
    SELECT make_timestamp((ts - ts % 10000) * 1000) AS stt, TRY_CAST(d.item AS BIGINT) AS sku_id,
           1 AS display_ct, 0 AS click_ct, 0 AS favor_ct, 0 AS cart_ct, 0 AS order_sku_num, 0 AS order_amount,
           NULL::BIGINT AS o_id, NULL::BIGINT AS p_id, 0 AS payment_amount, NULL::BIGINT AS r_id, 0 AS refund_amount,
           0 AS comment_ct, 0 AS good_comment_ct
    FROM (SELECT ts, unnest(displays) AS d FROM pages) WHERE d.item_type = 'sku_id' AND TRY_CAST(d.item AS BIGINT) IS NOT NULL
    UNION ALL
    SELECT make_timestamp((ts - ts % 10000) * 1000), TRY_CAST(page.item AS BIGINT), 0, 1, 0, 0, 0, 0, NULL, NULL, 0, NULL, 0, 0, 0
    FROM pages WHERE page.page_id = 'good_detail' AND page.item_type = 'sku_id' AND TRY_CAST(page.item AS BIGINT) IS NOT NULL
    UNION ALL
    SELECT make_timestamp((epoch_ms(create_time) - epoch_ms(create_time) % 10000) * 1000), sku_id, 0, 0, 1, 0, 0, 0, NULL, NULL, 0, NULL, 0, 0, 0
    FROM favor_info WHERE coalesce(is_cancel, '') <> '1'
    UNION ALL
    SELECT make_timestamp((epoch_ms(create_time) - epoch_ms(create_time) % 10000) * 1000), sku_id, 0, 0, 0, 1, 0, 0, NULL, NULL, 0, NULL, 0, 0, 0 FROM cart_info
    UNION ALL
    SELECT make_timestamp((epoch_ms(create_time) - epoch_ms(create_time) % 10000) * 1000), sku_id, 0, 0, 0, 0, sku_num, split_total_amount, order_id, NULL, 0, NULL, 0, 0, 0 FROM wi
    UNION ALL
    SELECT make_timestamp((epoch_ms(order_create_time) - epoch_ms(order_create_time) % 10000) * 1000), sku_id, 0, 0, 0, 0, 0, 0, NULL, order_id, split_total_amount, NULL, 0, 0, 0 FROM pw
    UNION ALL
    SELECT make_timestamp((epoch_ms(create_time) - epoch_ms(create_time) % 10000) * 1000), sku_id, 0, 0, 0, 0, 0, 0, NULL, NULL, 0, order_id, refund_amount, 0, 0 FROM refund_info
    UNION ALL
    SELECT make_timestamp((epoch_ms(create_time) - epoch_ms(create_time) % 10000) * 1000), sku_id, 0, 0, 0, 0, 0, 0, NULL, NULL, 0, NULL, 0, 1,
           CASE WHEN appraise = '1201' THEN 1 ELSE 0 END FROM comment_info
),
agg AS (
    SELECT stt, sku_id, sum(display_ct)::BIGINT AS display_ct, sum(click_ct)::BIGINT AS click_ct,
           sum(favor_ct)::BIGINT AS favor_ct, sum(cart_ct)::BIGINT AS cart_ct, sum(order_sku_num)::BIGINT AS order_sku_num,
           CAST(sum(order_amount) AS DECIMAL(18,2)) AS order_amount, count(DISTINCT o_id) AS order_ct,
           CAST(sum(payment_amount) AS DECIMAL(18,2)) AS payment_amount, count(DISTINCT p_id) AS paid_order_ct,
           count(DISTINCT r_id) AS refund_order_ct, CAST(sum(refund_amount) AS DECIMAL(18,2)) AS refund_amount,
           sum(comment_ct)::BIGINT AS comment_ct, sum(good_comment_ct)::BIGINT AS good_comment_ct
    FROM ev GROUP BY 1, 2
),
product_stats_rows AS (
    SELECT a.stt, a.stt + INTERVAL 10 SECOND AS edt, a.sku_id, s.sku_name, s.price AS sku_price, s.spu_id, s.spu_name,
           s.tm_id, s.tm_name, s.category3_id, s.category3_name, a.display_ct, a.click_ct, a.favor_ct, a.cart_ct,
           a.order_sku_num, a.order_amount, a.order_ct, a.payment_amount, a.paid_order_ct, a.refund_order_ct,
           a.refund_amount, a.comment_ct, a.good_comment_ct
    FROM agg a LEFT JOIN sku_dim s ON s.sku_id = a.sku_id
),
t AS (SELECT * FROM (
    SELECT dt, CAST(row_number() OVER (PARTITION BY dt ORDER BY order_amount DESC, tm_id NULLS LAST) AS INTEGER) AS rank,
           tm_id, tm_name, order_amount
    FROM (SELECT (DATE '1970-01-01' + CAST((epoch_ms(stt) + 28800000) // 86400000 AS INTEGER)) AS dt, tm_id, max(tm_name) AS tm_name, CAST(sum(order_amount) AS DECIMAL(18,2)) AS order_amount
          FROM product_stats_rows GROUP BY 1, 2)
    WHERE order_amount > 0
) WHERE rank <= 20
)
SELECT dt, list(tm_name ORDER BY rank) AS categories, list(order_amount ORDER BY rank) AS "values" FROM t GROUP BY dt
