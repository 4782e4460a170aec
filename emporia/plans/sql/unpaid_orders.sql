-- Orders whose newest version is still unpaid (1001).
WITH latest AS (
    SELECT DISTINCT ON (id) * FROM order_info ORDER BY id, operate_time DESC NULLS LAST, order_status DESC
)
SELECT id, user_id, total_amount, create_time, expire_time FROM latest WHERE order_status = '1001'
