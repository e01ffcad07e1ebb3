WITH trips AS (
    SELECT *, order_date + to_minutes(delivery_time) AS ended FROM (SELECT DISTINCT * FROM fact_orders)
    WHERE lower(trim(order_status)) = 'delivered' AND rider_id IS NOT NULL AND order_date IS NOT NULL AND delivery_time > 0
)
SELECT a.rider_id, a.order_id AS order_id_a, b.order_id AS order_id_b, greatest(a.order_date, b.order_date) AS overlap_start,
       (epoch_us(least(a.ended, b.ended)) - epoch_us(greatest(a.order_date, b.order_date))) / 60000000 AS overlap_minutes,
       a.restaurant_id = b.restaurant_id AS same_restaurant
FROM trips a JOIN trips b ON a.rider_id = b.rider_id AND a.order_id < b.order_id AND a.order_date < b.ended AND b.order_date < a.ended
