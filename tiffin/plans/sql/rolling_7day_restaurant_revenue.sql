-- Per restaurant and day: delivered value that day and over the seven calendar days ending it.
WITH daily AS (
  SELECT restaurant_id, CAST(order_date AS DATE) AS day, coalesce(sum(order_value), 0) AS day_value
  FROM (SELECT DISTINCT * FROM fact_orders) f
  WHERE restaurant_id IS NOT NULL AND order_date IS NOT NULL AND lower(trim(order_status)) = 'delivered'
  GROUP BY 1, 2
)
SELECT a.restaurant_id, a.day, a.day_value,
       (SELECT sum(b.day_value) FROM daily b
         WHERE b.restaurant_id = a.restaurant_id AND b.day BETWEEN a.day - 6 AND a.day) AS rolling_7d_value
FROM daily a
