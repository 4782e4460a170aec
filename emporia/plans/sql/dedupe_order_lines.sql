-- Order lines with repeats of the same id at the same time removed (the copies of a line).
SELECT DISTINCT ON (id, create_time) * FROM order_detail ORDER BY id, create_time
