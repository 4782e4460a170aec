-- The earliest order (create_time, then id) of every user is flagged '1'.
WITH o AS (SELECT id, max(user_id) AS user_id, min(create_time) AS create_time FROM order_info GROUP BY id),
f AS (SELECT DISTINCT ON (user_id) id FROM o ORDER BY user_id, create_time, id)
SELECT o.id, o.user_id, o.create_time, CASE WHEN f.id IS NULL THEN '0' ELSE '1' END AS if_first_order
FROM o LEFT JOIN f ON o.id = f.id
