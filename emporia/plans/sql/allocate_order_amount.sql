-- Order totals split over lines in whole cents, half up; the last line (by id) takes the remainder.
WITH o AS (SELECT DISTINCT ON (id) * FROM order_info WHERE order_status = '1001' ORDER BY id),
l AS (SELECT DISTINCT ON (id) * FROM order_detail ORDER BY id),
j AS (
    SELECT l.id AS detail_id, l.order_id, l.sku_id, l.order_price, l.sku_num, o.total_amount, o.original_total_amount,
           CAST(round(l.order_price * 100) AS HUGEINT) * l.sku_num * CAST(round(o.total_amount * 100) AS HUGEINT) AS num,
           CAST(round(o.original_total_amount * 100) AS HUGEINT) AS den
    FROM l JOIN o ON l.order_id = o.id
),
s AS (
    SELECT *, CASE WHEN den = 0 THEN 0 ELSE (2 * num + den) // (2 * den) END AS share_cents,
           max(detail_id) OVER (PARTITION BY order_id) AS last_id
    FROM j
),
t AS (SELECT *, sum(share_cents) OVER (PARTITION BY order_id) AS sum_cents FROM s)
SELECT detail_id, order_id, sku_id, order_price, sku_num, total_amount, original_total_amount,
       CAST(CASE WHEN detail_id = last_id THEN CAST(round(total_amount * 100) AS HUGEINT) - (sum_cents - share_cents)
                 ELSE share_cents END AS DECIMAL(38, 0)) / 100 AS final_detail_amount
FROM t
