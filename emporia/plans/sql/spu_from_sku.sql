-- Product families from current SKU rows.
WITH s AS (
    SELECT DISTINCT ON (id) id, data FROM (
        SELECT CAST(json_extract(data, '$.id') AS BIGINT) AS id, data, ts, seq FROM db_changes
        WHERE "table" = 'sku_info' AND type IN ('insert', 'update', 'bootstrap-insert') AND data IS NOT NULL AND trim(data) <> '{}'
    ) ORDER BY id, ts DESC, seq DESC
),
t AS (
    SELECT CAST(json_extract(data, '$.spu_id') AS BIGINT) AS spu_id, CAST(json_extract(data, '$.category3_id') AS BIGINT) AS c3,
           CAST(json_extract(data, '$.tm_id') AS BIGINT) AS tm, json_extract_string(data, '$.sku_name') AS name
    FROM s
),
g AS (SELECT spu_id, count(*) AS sku_count, max(c3) AS category3_id, max(tm) AS tm_id, max(name) AS name FROM t GROUP BY spu_id)
SELECT spu_id, sku_count, category3_id, tm_id,
       CASE WHEN instr(substr(name, 9), ' ') > 0 THEN substr(name, 1, 8 + instr(substr(name, 9), ' ')) ELSE '' END AS spu_name
FROM g
