-- Orders beside their payments and refunds, with the first disagreement.
WITH o AS (
  SELECT id AS order_id, order_status, total_amount FROM order_info
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY operate_time DESC NULLS LAST, order_status DESC) = 1
), p AS (
  SELECT order_id, count(*) AS payments, sum(total_amount) AS paid_amount
  FROM (SELECT DISTINCT ON (id) id, order_id, total_amount FROM payment_info) GROUP BY order_id
), r AS (SELECT order_id, count(*) AS refunds, sum(refund_amount) AS refund_amount FROM refund_info GROUP BY order_id),
ids AS (SELECT order_id FROM o UNION SELECT order_id FROM p UNION SELECT order_id FROM r),
x AS (
  SELECT order_id, order_status, total_amount, coalesce(payments, 0) AS payments, coalesce(paid_amount, 0) AS paid_amount,
         coalesce(refunds, 0) AS refunds, coalesce(refund_amount, 0) AS refund_amount
  FROM ids LEFT JOIN o USING (order_id) LEFT JOIN p USING (order_id) LEFT JOIN r USING (order_id)
)
SELECT *, CASE WHEN order_status IS NULL THEN 'no_order'
               WHEN payments > 0 AND order_status IN ('1001', '1003') THEN 'paid_but_open'
               WHEN payments = 0 AND order_status NOT IN ('1001', '1003') THEN 'marked_paid'
               WHEN payments > 0 AND paid_amount <> total_amount THEN 'amount_differs'
               WHEN refund_amount > paid_amount THEN 'over_refunded' ELSE 'ok' END AS finding
FROM x
