-- Non-null fact keys with no dimension row.
SELECT 'customer_id' AS fk_column, customer_id AS key_value, count(*) AS fact_rows, count(DISTINCT order_id) AS orders
FROM fact_orders f WHERE customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_customers d WHERE d.customer_id = f.customer_id)
GROUP BY 2
UNION ALL
SELECT 'restaurant_id', restaurant_id, count(*), count(DISTINCT order_id)
FROM fact_orders f WHERE restaurant_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_restaurants d WHERE d.restaurant_id = f.restaurant_id)
GROUP BY 2
UNION ALL
SELECT 'rider_id', rider_id, count(*), count(DISTINCT order_id)
FROM fact_orders f WHERE rider_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_riders d WHERE d.rider_id = f.rider_id)
GROUP BY 2
