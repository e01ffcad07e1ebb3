WITH trips AS (
    SELECT order_date AS begun, order_date + to_minutes(delivery_time) AS ended FROM (SELECT DISTINCT * FROM fact_orders)
    WHERE lower(trim(order_status)) = 'delivered' AND order_date IS NOT NULL AND delivery_time > 0
), starts AS (
    SELECT begun, count(*) AS n FROM trips GROUP BY begun
), loads AS (
    SELECT s.begun, any_value(s.n) AS n, count(*) AS load
    FROM starts s JOIN trips t ON t.begun <= s.begun AND t.ended > s.begun GROUP BY s.begun
)
SELECT CAST(begun AS DATE) AS day, CAST(sum(n) AS BIGINT) AS deliveries, max(load) AS peak_deliveries,
       arg_min(begun, (-load, begun)) AS peak_at
FROM loads GROUP BY 1
