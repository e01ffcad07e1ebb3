-- Primary keys occurring more than once, and null keys, per table.
SELECT 'fact_orders' AS table_name, order_id AS key_value, count(*) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM fact_orders g WHERE g.order_id IS NOT DISTINCT FROM f.order_id)) AS distinct_rows
FROM fact_orders f GROUP BY order_id HAVING count(*) > 1 OR order_id IS NULL
UNION ALL
SELECT 'dim_customers', customer_id, count(*),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM dim_customers g WHERE g.customer_id IS NOT DISTINCT FROM f.customer_id))
FROM dim_customers f GROUP BY customer_id HAVING count(*) > 1 OR customer_id IS NULL
UNION ALL
SELECT 'dim_restaurants', restaurant_id, count(*),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM dim_restaurants g WHERE g.restaurant_id IS NOT DISTINCT FROM f.restaurant_id))
FROM dim_restaurants f GROUP BY restaurant_id HAVING count(*) > 1 OR restaurant_id IS NULL
UNION ALL
SELECT 'dim_riders', rider_id, count(*),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM dim_riders g WHERE g.rider_id IS NOT DISTINCT FROM f.rider_id))
FROM dim_riders f GROUP BY rider_id HAVING count(*) > 1 OR rider_id IS NULL
