-- Placed orders recomputed from their lines.
WITH placed AS (SELECT DISTINCT ON (id) * FROM order_info WHERE order_status = '1001' ORDER BY id),
lines AS (SELECT DISTINCT ON (id) * FROM order_detail ORDER BY id),
s AS (
    SELECT order_id, sum(order_price * sku_num) AS lo,
           sum(order_price * sku_num - coalesce(split_activity_amount, 0) - coalesce(split_coupon_amount, 0)) AS ln
    FROM lines GROUP BY order_id
)
SELECT o.id, o.total_amount, o.original_total_amount,
       CAST(coalesce(s.lo, 0) AS DECIMAL(18,2)) AS lines_original, CAST(coalesce(s.ln, 0) AS DECIMAL(18,2)) AS lines_net,
       CAST(coalesce(s.lo, 0) - o.activity_reduce_amount - o.coupon_reduce_amount + coalesce(o.feight_fee, 0) AS DECIMAL(18,2)) AS expected_total,
       coalesce(coalesce(s.lo, 0) - o.activity_reduce_amount - o.coupon_reduce_amount + coalesce(o.feight_fee, 0) = o.total_amount
                AND coalesce(s.lo, 0) = o.original_total_amount, false) AS matches
FROM placed o LEFT JOIN s ON s.order_id = o.id
