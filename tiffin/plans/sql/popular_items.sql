-- Each customer's three favourite restaurants (not cancelled), ranked by count then id.
SELECT customer_id, restaurant_id, order_count, order_value, rank
FROM (
    SELECT customer_id, restaurant_id, count(*) AS order_count, CAST(sum(order_value) AS DECIMAL(18,2)) AS order_value,
           row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, restaurant_id) AS rank
    FROM (SELECT DISTINCT * FROM fact_orders) f
    WHERE restaurant_id IS NOT NULL AND coalesce(lower(trim(order_status)), '') <> 'cancelled'
    GROUP BY customer_id, restaurant_id
) t
WHERE rank <= 3
