-- Lines paired with their order when the two times share a 50 s window sliding by 5 s.
WITH o AS (SELECT DISTINCT ON (id) * FROM order_info WHERE order_status = '1001' ORDER BY id),
l AS (SELECT DISTINCT ON (id) * FROM order_detail ORDER BY id)
SELECT l.id AS detail_id, l.order_id, l.sku_id, l.sku_num, l.order_price, o.create_time AS order_create_time,
       l.create_time AS line_create_time, o.total_amount
FROM l JOIN o ON l.order_id = o.id
WHERE abs(epoch_ms(l.create_time) // 5000 - epoch_ms(o.create_time) // 5000) <= 9
