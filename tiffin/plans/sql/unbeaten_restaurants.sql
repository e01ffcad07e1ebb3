WITH speed AS (
    SELECT restaurant_id, avg(delivery_time) AS avg_minutes, count(*) AS deliveries FROM (SELECT DISTINCT * FROM fact_orders)
    WHERE lower(trim(order_status)) = 'delivered' AND delivery_time IS NOT NULL GROUP BY restaurant_id
), rated AS (
    SELECT restaurant_id, restaurant_name, round(try_cast(trim(restaurant_rating) AS decimal(38, 18)), 1) AS rating FROM dim_restaurants
), taking_part AS (
    SELECT restaurant_id, restaurant_name, rating::decimal(3, 1) AS rating, avg_minutes, deliveries
    FROM rated JOIN speed USING (restaurant_id) WHERE rating < 100
)
SELECT * FROM taking_part t WHERE NOT EXISTS (
    SELECT 1 FROM taking_part o
    WHERE o.rating >= t.rating AND o.deliveries >= t.deliveries AND o.avg_minutes <= t.avg_minutes
      AND (o.rating > t.rating OR o.deliveries > t.deliveries OR o.avg_minutes < t.avg_minutes)
)
