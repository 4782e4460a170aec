-- Orders per local day and the channel of the buyer's last log row up to the order.
WITH placed AS (
  SELECT DISTINCT ON (id) id, user_id, total_amount, create_time FROM order_info WHERE order_status = '1001'
), used AS (
  SELECT common.uid AS uid, make_timestamptz(ts * 1000) AS at, min(common.ch) AS ch
  FROM app_log WHERE common.uid IS NOT NULL AND common.ch IS NOT NULL GROUP BY ALL
)
SELECT CAST(create_time AT TIME ZONE 'UTC' + INTERVAL 8 HOUR AS DATE) AS dt, ch, count(*) AS orders,
       count(DISTINCT user_id) AS buyers, CAST(sum(total_amount) AS DECIMAL(18,2)) AS amount
FROM placed ASOF LEFT JOIN used ON CAST(placed.user_id AS VARCHAR) = used.uid AND placed.create_time >= used.at
GROUP BY dt, ch
