-- Orders and value per cuisine over orders not cancelled, ranked.
WITH per AS (
  SELECT nullif(lower(trim(r.cuisine_type)), '') AS cuisine, count(*) AS order_count, sum(f.order_value) AS order_value
  FROM (SELECT DISTINCT * FROM fact_orders) f
  LEFT JOIN dim_restaurants r ON r.restaurant_id = f.restaurant_id
  WHERE f.order_status IS NULL OR lower(trim(f.order_status)) <> 'cancelled'
  GROUP BY 1
)
SELECT cuisine, order_count, order_value,
       CAST(row_number() OVER (ORDER BY order_count DESC, cuisine ASC NULLS LAST) AS INTEGER) AS rank
FROM per
