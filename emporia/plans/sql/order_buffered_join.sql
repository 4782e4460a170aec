-- Lines and orders matched within 600 s, and the rows of either side left alone.
WITH o AS (SELECT DISTINCT ON (id) * FROM order_info WHERE order_status = '1001' ORDER BY id),
l AS (SELECT DISTINCT ON (id) * FROM order_detail ORDER BY id)
SELECT coalesce(l.order_id, o.id) AS order_id, l.id AS detail_id, o.create_time AS order_create_time,
       l.create_time AS line_create_time,
       CASE WHEN l.id IS NOT NULL AND o.id IS NOT NULL THEN 'both' WHEN l.id IS NOT NULL THEN 'line_only' ELSE 'order_only' END AS matched
FROM l FULL OUTER JOIN o ON l.order_id = o.id AND abs(epoch_ms(l.create_time) - epoch_ms(o.create_time)) <= 600000
