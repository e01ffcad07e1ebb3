-- Delivery time distribution per normalised rider vehicle type, delivered orders.
SELECT nullif(lower(trim(d.rider_vehicle_type)), '') AS vehicle_type,
       count(*) AS deliveries,
       avg(f.delivery_time) AS avg_minutes,
       min(f.delivery_time) AS min_minutes,
       max(f.delivery_time) AS max_minutes,
       quantile_cont(f.delivery_time, 0.5) AS p50_minutes,
       quantile_cont(f.delivery_time, 0.9) AS p90_minutes
FROM (SELECT DISTINCT * FROM fact_orders) f
LEFT JOIN dim_riders d ON d.rider_id = f.rider_id
WHERE lower(trim(f.order_status)) = 'delivered' AND f.delivery_time IS NOT NULL
GROUP BY 1
