-- Delivered value at restaurant, cuisine and total level.
WITH rows AS (
  SELECT nullif(lower(trim(r.cuisine_type)), '') AS cuisine, f.restaurant_id, f.order_value
  FROM (SELECT DISTINCT * FROM fact_orders) f
  LEFT JOIN dim_restaurants r ON r.restaurant_id = f.restaurant_id
  WHERE lower(trim(f.order_status)) = 'delivered'
)
SELECT 'restaurant' AS level, cuisine, restaurant_id, count(*) AS orders, sum(order_value) AS revenue FROM rows GROUP BY cuisine, restaurant_id
UNION ALL
SELECT 'cuisine', cuisine, NULL, count(*), sum(order_value) FROM rows GROUP BY cuisine
UNION ALL
SELECT 'total', NULL, NULL, count(*), sum(order_value) FROM rows
