-- Per restaurant, the share of its orders with a status that were cancelled.
SELECT restaurant_id, count(*) AS orders,
       count(*) FILTER (WHERE lower(trim(order_status)) = 'cancelled') AS cancelled,
       (count(*) FILTER (WHERE lower(trim(order_status)) = 'cancelled')) / count(*) AS cancellation_rate
FROM (SELECT DISTINCT * FROM fact_orders) f
WHERE restaurant_id IS NOT NULL AND order_status IS NOT NULL
GROUP BY restaurant_id
