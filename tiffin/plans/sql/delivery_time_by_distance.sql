WITH delivered AS (
    SELECT DISTINCT * FROM fact_orders WHERE lower(trim(order_status)) = 'delivered' AND delivery_time IS NOT NULL
), routed AS (
    SELECT pickup_zone, distance_km::DOUBLE AS km, delivery_time::DOUBLE AS minutes
    FROM delivered JOIN order_routes USING (order_id) WHERE distance_km IS NOT NULL
)
SELECT pickup_zone, count(*) AS deliveries, avg(km) AS avg_km, avg(minutes) AS avg_minutes,
       CASE WHEN max(km) > min(km) THEN regr_slope(minutes, km) END AS minutes_per_km,
       CASE WHEN max(km) > min(km) THEN regr_intercept(minutes, km) END AS base_minutes
FROM routed GROUP BY pickup_zone
