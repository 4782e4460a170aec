-- Order lines per brand ordered by mean line price.
WITH cur_sku_info AS (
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
lines AS (SELECT DISTINCT ON (id) * FROM order_detail ORDER BY id),
le AS (
    SELECT l.id, l.order_id, l.sku_id, l.sku_name, l.order_price, l.sku_num, l.create_time,
           s.spu_id, s.tm_id, s.category3_id, s.spu_name, s.tm_name, s.category3_name
    FROM lines l LEFT JOIN sku_dim s ON s.sku_id = l.sku_id
)
SELECT CAST(row_number() OVER (ORDER BY avg(CAST(order_price AS DOUBLE)) DESC, tm_id NULLS LAST) AS INTEGER) AS rank,
       tm_id, max(tm_name) AS tm_name, count(*) AS doc_count, avg(CAST(order_price AS DOUBLE)) AS avg_price
FROM le GROUP BY tm_id
