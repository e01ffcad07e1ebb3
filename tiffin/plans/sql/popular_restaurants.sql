-- Ten restaurants with most orders not cancelled.
WITH per AS (
  SELECT restaurant_id, count(*) AS order_count, sum(order_value) AS order_value
  FROM (SELECT DISTINCT * FROM fact_orders) f
  WHERE restaurant_id IS NOT NULL
    AND (order_status IS NULL OR lower(trim(order_status)) <> 'cancelled')
  GROUP BY restaurant_id
), ranked AS (
  SELECT *, row_number() OVER (ORDER BY order_count DESC, restaurant_id ASC) AS rank FROM per
)
SELECT CAST(rank AS INTEGER) AS rank, p.restaurant_id, r.restaurant_name, order_count, order_value
FROM ranked p LEFT JOIN dim_restaurants r ON r.restaurant_id = p.restaurant_id
WHERE rank <= 10
