-- Orders and value per UTC day and normalised cuisine (null: unknown).
SELECT CAST(f.order_date AS DATE) AS day,
       nullif(lower(trim(r.cuisine_type)), '') AS cuisine,
       count(*) AS order_count,
       sum(f.order_value) AS order_value
FROM (SELECT DISTINCT * FROM fact_orders) f
LEFT JOIN dim_restaurants r ON r.restaurant_id = f.restaurant_id
WHERE f.order_date IS NOT NULL
GROUP BY 1, 2
