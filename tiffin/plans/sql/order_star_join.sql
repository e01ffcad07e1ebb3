-- Each distinct fact row with customer, restaurant and rider attributes.
SELECT f.*, c.customer_name, r.restaurant_name, r.cuisine_type, d.rider_name, d.rider_vehicle_type
FROM (SELECT DISTINCT * FROM fact_orders) f
LEFT JOIN dim_customers c ON c.customer_id = f.customer_id
LEFT JOIN dim_restaurants r ON r.restaurant_id = f.restaurant_id
LEFT JOIN dim_riders d ON d.rider_id = f.rider_id
