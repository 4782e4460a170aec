-- Newest stored version of each order; a null operate_time is the oldest; ties by greater status.
SELECT DISTINCT ON (id) *
FROM order_info
ORDER BY id, operate_time DESC NULLS LAST, order_status DESC
