-- Products most often ordered together with those a buyer has.
WITH o AS (SELECT DISTINCT id AS order_id, user_id FROM order_info WHERE order_status = '1001'),
l AS (SELECT DISTINCT order_id, user_id, sku_id FROM (SELECT DISTINCT id, order_id, sku_id FROM order_detail) JOIN o USING (order_id)),
together AS (
  SELECT a.sku_id AS a, b.sku_id AS b, count(*) AS n FROM l a JOIN l b ON a.order_id = b.order_id AND a.sku_id <> b.sku_id GROUP BY 1, 2
), bought AS (SELECT DISTINCT user_id, sku_id FROM l),
scores AS (
  SELECT user_id, t.b AS sku_id, CAST(sum(n) AS BIGINT) AS score FROM bought JOIN together t ON t.a = sku_id
  WHERE NOT EXISTS (SELECT 1 FROM bought x WHERE x.user_id = bought.user_id AND x.sku_id = t.b)
  GROUP BY 1, 2
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, sku_id) AS rank, sku_id, score
FROM scores QUALIFY rank <= 10
