-- Per restaurant and Monday-based UTC week: delivered orders, those over 60 minutes, and their share.
SELECT restaurant_id, CAST(date_trunc('week', order_date) AS DATE) AS week,
       count(*) AS deliveries,
       CAST(sum(CASE WHEN delivery_time > 60 THEN 1 ELSE 0 END) AS BIGINT) AS late_deliveries,
       sum(CASE WHEN delivery_time > 60 THEN 1 ELSE 0 END) * 1.0 / count(*) AS late_rate
FROM (SELECT DISTINCT * FROM fact_orders) f
WHERE lower(trim(order_status)) = 'delivered' AND restaurant_id IS NOT NULL
  AND order_date IS NOT NULL AND delivery_time IS NOT NULL
GROUP BY 1, 2
