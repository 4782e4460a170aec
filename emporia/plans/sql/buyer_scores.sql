-- Buyers by last day, orders and amount, each rated by the share of buyers with a smaller value.
WITH latest AS (
  SELECT * FROM order_info
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY operate_time DESC NULLS LAST, order_status DESC) = 1
), buyers AS (
  SELECT user_id, CAST(max(create_time) AT TIME ZONE 'UTC' + INTERVAL 8 HOUR AS DATE) AS last_dt, count(*) AS orders,
         CAST(sum(total_amount) AS DECIMAL(18,2)) AS amount
  FROM latest WHERE order_status IN ('1002', '1004') GROUP BY user_id
)
SELECT *,
       1 + 5 * (rank() OVER (ORDER BY last_dt) - 1) // count(*) OVER () AS recency_score,
       1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER () AS frequency_score,
       1 + 5 * (rank() OVER (ORDER BY amount) - 1) // count(*) OVER () AS amount_score
FROM buyers
