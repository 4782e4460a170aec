-- Each buyer's first order, by create_time then id.
WITH o AS (SELECT id, max(user_id) AS user_id, min(create_time) AS create_time FROM order_info GROUP BY id)
SELECT DISTINCT ON (user_id) user_id, id AS first_order_id, create_time AS first_order_time
FROM o ORDER BY user_id, create_time, id
