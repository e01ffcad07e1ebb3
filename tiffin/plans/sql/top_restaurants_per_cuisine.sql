-- Three most-ordered restaurants (not cancelled) within each known cuisine.
WITH per AS (
  SELECT lower(trim(r.cuisine_type)) AS cuisine, f.restaurant_id, count(*) AS order_count
  FROM (SELECT DISTINCT * FROM fact_orders) f
  JOIN dim_restaurants r ON r.restaurant_id = f.restaurant_id
  WHERE nullif(lower(trim(r.cuisine_type)), '') IS NOT NULL
    AND (f.order_status IS NULL OR lower(trim(f.order_status)) <> 'cancelled')
  GROUP BY 1, 2
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY cuisine ORDER BY order_count DESC, restaurant_id) AS rank FROM per
)
SELECT cuisine, CAST(rank AS INTEGER) AS rank, restaurant_id, order_count FROM ranked WHERE rank <= 3
