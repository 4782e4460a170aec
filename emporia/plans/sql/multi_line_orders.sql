-- Orders with at least two distinct line ids.
SELECT order_id, count(DISTINCT id) AS n FROM order_detail GROUP BY order_id HAVING count(DISTINCT id) >= 2
