-- Order lines beside the price that the change log had last given their SKU.
WITH prices AS (
  SELECT CAST(data->>'$.id' AS BIGINT) AS sku_id, make_timestamptz(ts * 1000000) AS at,
         arg_max(CAST(data->>'$.price' AS DECIMAL(18,2)), seq) AS list_price
  FROM db_changes
  WHERE "table" = 'sku_info' AND type IN ('insert', 'update', 'bootstrap-insert')
    AND json_type(data, '$.price') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
  GROUP BY ALL
), lines AS (SELECT DISTINCT ON (id) * FROM order_detail)
SELECT id AS order_detail_id, order_id, lines.sku_id, create_time, order_price, list_price,
       CAST(order_price - list_price AS DECIMAL(18,2)) AS difference
FROM lines ASOF LEFT JOIN prices ON lines.sku_id = prices.sku_id AND lines.create_time >= prices.at
