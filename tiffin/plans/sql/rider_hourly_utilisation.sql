-- Per rider and UTC hour of ordering: delivered orders and their delivery minutes.
SELECT rider_id, date_trunc('hour', order_date) AS hour,
       count(*) AS deliveries,
       CAST(coalesce(sum(delivery_time), 0) AS BIGINT) AS delivered_minutes
FROM (SELECT DISTINCT * FROM fact_orders) f
WHERE lower(trim(order_status)) = 'delivered' AND rider_id IS NOT NULL AND order_date IS NOT NULL
GROUP BY 1, 2
