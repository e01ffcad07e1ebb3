-- Per rider over delivered orders: deliveries, mean minutes, tips, tip share.
WITH per AS (
  SELECT rider_id, count(*) AS deliveries, avg(delivery_time) AS avg_delivery_minutes,
         sum(tip_amount) AS tips,
         sum(order_value) FILTER (WHERE tip_amount IS NOT NULL AND order_value IS NOT NULL) AS base
  FROM (SELECT DISTINCT * FROM fact_orders) f
  WHERE rider_id IS NOT NULL AND lower(trim(order_status)) = 'delivered'
  GROUP BY rider_id
)
SELECT p.rider_id, d.rider_name, deliveries, avg_delivery_minutes, tips,
       CASE WHEN base <> 0 THEN CAST(tips AS DOUBLE) / CAST(base AS DOUBLE) END AS tip_share
FROM per p LEFT JOIN dim_riders d ON d.rider_id = p.rider_id
